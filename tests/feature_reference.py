"""Account and transaction features calculated in plain Python, used to check the Spark queries."""

from decimal import ROUND_HALF_UP, Decimal


def account_features(payments):
    """name_orig -> the published features, from rows with name_orig, type, amount and old_balance_orig."""
    accounts = {}
    for p in payments:
        accounts.setdefault(p["name_orig"], []).append(p)
    out = {}
    for name, own in accounts.items():
        amounts = [p["amount"] for p in own if p["amount"] is not None]
        mean = (sum(amounts) / len(amounts)).quantize(Decimal("0.000001"), ROUND_HALF_UP) if amounts else None
        out[name] = (name, len(own), mean, max(amounts, default=None), sum(p["type"] == "TRANSFER" for p in own),
                     sum(p["type"] == "CASH_OUT" for p in own), sum(p["old_balance_orig"] == 0 for p in own))
    return out


def transaction_features(payments):
    """txn_id -> derived columns of every TRANSFER and CASH_OUT."""
    def less(a, b):
        return None if a is None or b is None else a - b

    history, out = account_features(payments), {}
    totals = {}
    for p in payments:
        totals[p["name_orig"]] = totals.get(p["name_orig"], 0) + p["amount"]
    for p in payments:
        if p["type"] in ("TRANSFER", "CASH_OUT"):
            known = p["name_orig"] is not None
            count, cashouts = (history[p["name_orig"]][i] if known else None for i in (1, 5))
            high = known and p["amount"] * count > 3 * totals[p["name_orig"]]
            out[p["txn_id"]] = (less(p["old_balance_orig"], p["new_balance_orig"]), less(p["new_balance_dest"], p["old_balance_dest"]),
                                int(p["old_balance_orig"] == 0), int(p["new_balance_orig"] == 0), int(high), count, cashouts)
    return out
