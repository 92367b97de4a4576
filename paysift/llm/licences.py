"""Licence identifiers and notices in texts.

One Aho-Corasick automaton finds licence identifiers, the phrases of common
notices and the ``SPDX-License-Identifier`` tag in a single pass. Tags and
identifiers joined by ``AND``, ``OR`` and ``WITH`` are parsed as licence
expressions with a shunting-yard parser, which says whether the work may be
used under permissive terms.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.sources.tables import read_table

# Phrases whose every place is reported, and their labels.
NOTICES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# Further phrases and identifiers, in words as the scan sees them, and the licence each names.
LICENCES = {
    "apache license": "apache-2.0",
    "apache 2 0": "apache-2.0",
    "mit license": "mit",
    "bsd 2 clause": "bsd-2-clause",
    "bsd 3 clause": "bsd-3-clause",
    "mozilla public license": "mpl-2.0",
    "mpl 2 0": "mpl-2.0",
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "gpl 2 0": "gpl-2.0",
    "gpl 3 0": "gpl-3.0",
    "lgpl 2 1": "lgpl-2.1",
    "lgpl 3 0": "lgpl-3.0",
    "agpl 3 0": "agpl-3.0",
    "cc by nc": "cc-by-nc",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "cc by nc sa": "cc-by-nc-sa",
    "cc by nc nd": "cc-by-nc-nd",
    "cc0 1 0": "cc0-1.0",
    "public domain": "public-domain",
    "eclipse public license": "epl",
    "classpath exception 2 0": "classpath-exception-2.0",
}

TAG = "spdx license identifier"

# How freely a work under a licence may be used, from 0 (not at all) to 1; others count as 0.5.
FREEDOM = {
    "mit": 1.0, "bsd-2-clause": 1.0, "bsd-3-clause": 1.0, "apache-2.0": 1.0, "cc0-1.0": 1.0, "public-domain": 1.0,
    "cc-by": 0.9, "mpl-2.0": 0.6, "cc-by-sa": 0.5, "lgpl": 0.5, "gpl": 0.3, "agpl": 0.2, "cc-by-nc": 0.2,
    "cc-by-nd": 0.2, "cc-by-nc-sa": 0.1, "cc-by-nc-nd": 0.1, "reserved": 0.0,
}

# Operators of licence expressions and how tightly they bind.
BINDING = {"or": 1, "and": 2, "with": 3}

# Bytes that part words: all ASCII but digits and letters. Letters beyond ASCII belong to words.
_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))

_EXPRESSION = re.compile(r"spdx-license-identifier:[ \t]*((?:(?!spdx-license-identifier:)[a-z0-9.+\-() \t])+)")
_TOKEN = re.compile(r"[()]|[a-z0-9.+\-]+")
# The next token of a line that may go on with something else, such as the end of a comment.
_NEXT = re.compile(r"[ \t]*([()]|[a-z0-9](?:[a-z0-9.\-]*[a-z0-9])?\+?(?![a-z0-9]))")


def parse_expression(text: str) -> list[str]:
    """A licence expression in postfix order, ``with`` before ``and`` before ``or``.

    Raises ``ValueError`` for an expression that lacks an operand, an operator
    or a parenthesis.
    """
    output: list[str] = []
    waiting: list[str] = []
    operand_next = True
    for token in _TOKEN.findall(text.lower()):
        if token == "(" if operand_next else token == ")":
            if token == "(":
                waiting.append(token)
                continue
            while waiting and waiting[-1] != "(":
                output.append(waiting.pop())
            if not waiting:
                raise ValueError("a closing parenthesis has no partner")
            waiting.pop()
        elif token in "()" or (token in BINDING) == operand_next:
            raise ValueError(f"unexpected {token!r}")
        elif operand_next:
            output.append(token)
            operand_next = False
        else:
            while waiting and BINDING.get(waiting[-1], 0) >= BINDING[token]:
                output.append(waiting.pop())
            waiting.append(token)
            operand_next = True
    if operand_next or "(" in waiting:
        raise ValueError("the expression is not complete")
    return output + waiting[::-1]


def leading_expression(line: str) -> str:
    """The longest beginning of a line in lower case that is a licence expression; empty if there is none."""
    end = at = depth = 0
    operand_next = True
    while token := _NEXT.match(line, at):
        if token[1] == ("(" if operand_next else ")"):
            depth += 1 if operand_next else -1
            if depth < 0:
                break
        elif token[1] in "()" or (token[1] in BINDING) == operand_next:
            break
        else:
            operand_next = not operand_next
        at = token.end()
        if not operand_next and not depth:
            end = at
    return line[:end]


def licence_freedom(name: str) -> float:
    """The freedom of one identifier; versions and suffixes fall back to the licence they belong to."""
    name = name.removesuffix("+").removesuffix("-only").removesuffix("-or-later")
    while name:
        if name in FREEDOM:
            return FREEDOM[name]
        name = name.rpartition("-")[0]
    return 0.5


def expression_freedom(postfix: list[str]) -> float:
    """Evaluate a parsed expression: a choice is as free as its best side, a duty to both as its worst.

    An exception loosens the licence before it half way.
    """
    stack: list[float] = []
    for token in postfix:
        if token not in BINDING:
            stack.append(licence_freedom(token))
            continue
        right, left = stack.pop(), stack.pop()
        stack.append({"or": max(left, right), "and": min(left, right), "with": (1 + left) / 2}[token])
    return stack[0]


def build_automaton() -> ahocorasick.Automaton:
    """The automaton over all phrases, each between spaces so that only whole words match."""
    automaton = ahocorasick.Automaton()
    for phrase in {*NOTICES, *LICENCES, TAG}:
        automaton.add_word(f" {phrase} ", phrase)
    automaton.make_automaton()
    return automaton


def scan_text(text: str | None, automaton: ahocorasick.Automaton) -> tuple:
    """Word count, notices found with their first and last word, labels and score of one text.

    The score is the freedom of the strictest licence or expression found; a
    text without any scores 0.5. Licences within an expression count only
    through it. What follows an expression on its line is no part of it.
    """
    raw = (text or "").encode("utf-8", "replace")
    words = raw.translate(_WORDS).split()
    joined = f" {b' '.join(words).decode('latin-1')} "
    found, starts, base, tagged = set(), [], set(), False
    seen = at = 0
    hits = sorted((end - len(phrase) - 1, phrase) for end, phrase in automaton.iter(joined))
    for start, phrase in hits:
        if phrase in NOTICES:
            seen += joined.count(" ", at, start)
            at = start
            starts.append(seen)
            base.add(NOTICES[phrase])
        tagged |= phrase == TAG
        if phrase in LICENCES:
            found.add(LICENCES[phrase])
    outside, scores = found | base, []
    if tagged:
        def take(tag: re.Match) -> str:
            expression = leading_expression(tag[1])
            if expression:
                postfix = parse_expression(expression)
                found.update(token for token in postfix if token not in BINDING)
                scores.append(expression_freedom(postfix))
            return f"\n{tag[1][len(expression):]}"

        rest = _EXPRESSION.sub(take, raw.decode("utf-8").lower()).encode().translate(_WORDS).split()
        rest = f" {b' '.join(rest).decode('latin-1')} "
        outside = {NOTICES.get(phrase) or LICENCES[phrase] for _, phrase in automaton.iter(rest) if phrase != TAG}
    scores += [licence_freedom(label) for label in outside]
    return (len(words), len(starts), min(starts, default=None), max(starts, default=None),
            ",".join(sorted(base)), ",".join(sorted(base | found)), min(scores, default=0.5))


RESULT = ("n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
          "score double")


def scan_licences(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """One row per document with the licences its whole text names.

    Null texts count as empty: no words, no labels. Places and word counts
    refer to words of letters and digits, counted from 0. Repeated rows give
    repeated results.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = build_automaton()
        for batch in batches:
            rows = [scan_text(text.as_py(), automaton) for text in batch["_text"]]
            columns = list(zip(*rows, strict=True)) or [[]] * len(types)
            yield pa.RecordBatch.from_arrays(
                [batch["_id"], *[pa.array(c, t) for c, t in zip(columns, types, strict=True)]], ["_id", *names])

    names = [part.split()[0] for part in RESULT.split(", ")]
    types = [{"long": pa.int64(), "string": pa.string(), "double": pa.float64()}[part.split()[1]]
             for part in RESULT.split(", ")]
    source = docs.select(F.col(id_col).alias("_id"), F.col(text_col).cast("string").alias("_text"))
    found = source.mapInArrow(scan, f"_id {source.schema['_id'].dataType.simpleString()}, {RESULT}")
    return found.withColumnRenamed("_id", id_col)


def licences_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices, identifiers and a freedom score for every document."""
    return scan_licences(read_table(spark, data_dir, "documents"))
