"""A plain-Python reading of the landing-file rules, used to check the Spark queries."""

import csv
import re
from decimal import ROUND_HALF_UP, Decimal

from paysift.schemas import EXPORT_COLUMNS, EXPORT_TO_TABLE, INTEGER_EXPORT_COLUMNS, MONEY_EXPORT_COLUMNS

NUMERIC = ("step", "amount", "oldbalanceOrg", "newbalanceOrig", "oldbalanceDest", "newbalanceDest",
           "isFraud", "isFlaggedFraud")
NUMBER = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$")


def blank(v):
    return v is None or v == "" or v == "NaN"


def fields(line):
    return next(csv.reader([line]))


def header(line):
    return [re.sub(r'^"(.*)"$', r"\1", n) for n in line.split(",")]


def line_record(head, line):
    vals = fields(line)
    return {name: (vals[head.index(name)] if name in head and head.index(name) < len(vals) else None)
            for name in EXPORT_COLUMNS}


def bad(name, v):
    if blank(v):
        return False
    if not NUMBER.match(v):
        return True
    return name in INTEGER_EXPORT_COLUMNS and Decimal(v) != Decimal(v).to_integral_value()


def faults(head, rec):
    out = []
    if "amount" in head and blank(rec["amount"]):
        out.append("null_amount")
    if "isFraud" in head and blank(rec["isFraud"]):
        out.append("null_is_fraud")
    a = rec["amount"]
    if "amount" in head and a and NUMBER.match(a) and Decimal(a) < 0:
        out.append("negative_amount")
    nbad = sum(1 for n in NUMERIC if n in head and bad(n, rec[n]))
    if nbad:
        out.append("bad_number")
    if len(rec["type"] or "") > 20 or len(rec["nameOrig"] or "") > 50 or len(rec["nameDest"] or "") > 50:
        out.append("too_long")
    return out, nbad


def by_file(rows):
    files = {}
    for r in rows:
        files.setdefault(r.file_name, []).append((r.line_no, r.line))
    return {f: sorted(v) for f, v in files.items()}


def quality(rows):
    out = {}
    for f, lines in by_file(rows).items():
        head = header(dict(lines)[1]) if 1 in dict(lines) else []
        c = dict(data_lines=0, null_amount=0, null_is_fraud=0, negative_amount=0, bad_number=0, too_long=0)
        for no, line in lines:
            if no == 1:
                continue
            c["data_lines"] += 1
            rec = line_record(head, line)
            fl, nbad = faults(head, rec)
            for k in fl:
                if k != "bad_number":
                    c[k] += 1
            c["bad_number"] += nbad
        if "amount" not in head:
            c["null_amount"] = c["negative_amount"] = None
        if "isFraud" not in head:
            c["null_is_fraud"] = None
        ok = all(n in head for n in EXPORT_COLUMNS) and all(v == 0 for k, v in c.items() if k != "data_lines")
        out[f] = dict(c, passes=ok)
    return out


def typed(head, line):
    rec = line_record(head, line)
    out = {}
    for export, col in EXPORT_TO_TABLE.items():
        v = rec[export]
        if export in MONEY_EXPORT_COLUMNS:
            out[col] = None if blank(v) else Decimal(v).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        elif export in INTEGER_EXPORT_COLUMNS:
            out[col] = None if blank(v) else int(Decimal(v))
        else:
            out[col] = v if v else None
    return out
