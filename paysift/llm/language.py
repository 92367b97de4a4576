"""Language identification that weighs a text against what surrounds it.

A text's letters give a likelihood for each language. To that comes evidence
from outside: the language a page declares, the country its address ends in,
and what else its host publishes. Host priors are smoothed towards their
domain's and these towards the whole corpus, so a host with few pages hardly
counts. Bayes' rule joins all of it, and text that says little leaves the
decision to the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from paysift.llm.text import text_buffer
from paysift.session import checkpoint_root
from paysift.sources.tables import read_table

# Letter triples are counted in this many buckets.
BUCKETS = 1 << 14

# Share of each language's triples that is spread over all buckets. It is the same for all,
# so that text in none of them does not go to the language with the fewest texts.
UNSEEN = 0.01

# Neighbouring triples repeat each other, so a long text counts as this many independent ones.
INDEPENDENT_TRIPLES = 40

# How often a declaration and an address agree with the text, from which their odds follow.
DECLARED_RIGHT = 0.9
SUFFIX_RIGHT = 0.7

# Rows that the prior of the level above weighs as much as.
PRIOR_ROWS = 20.0

# Texts below this probability are rejected.
ACCEPTED = 0.5

# Main languages of country suffixes.
SUFFIX_LANGUAGE = {
    "de": "de", "at": "de", "fr": "fr", "es": "es", "mx": "es", "ar": "es", "cl": "es", "co": "es", "pe": "es",
    "uk": "en", "us": "en", "au": "en", "nz": "en", "ie": "en", "it": "it", "pt": "pt", "br": "pt", "nl": "nl",
    "pl": "pl", "ru": "ru", "se": "sv", "dk": "da", "no": "no", "fi": "fi", "tr": "tr", "jp": "ja", "kr": "ko",
    "cn": "zh", "tw": "zh", "cz": "cs", "gr": "el", "hu": "hu", "ro": "ro", "ua": "uk", "vn": "vi", "id": "id",
}

_LOWER = np.full(256, 32, np.uint8)
_LOWER[128:] = np.arange(128, 256)
_LOWER[65:91] = _LOWER[97:123] = np.arange(97, 123)


def _triples(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all byte triples that hold a letter, and the row each is in."""
    data, offsets = text_buffer(column)
    if len(data) < 3:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    letters = _LOWER[data].astype(np.uint32)
    codes = letters[:-2] | letters[1:-1] << np.uint32(8) | letters[2:] << np.uint32(16)
    inside = np.ones(len(codes), bool)
    for back in (1, 2):  # a triple must not reach into the next row
        edges = offsets[1:-1] - back
        inside[edges[(edges >= 0) & (edges < len(codes))]] = False
    at = np.flatnonzero(inside & (codes != 0x202020))
    buckets = (codes[at] * np.uint32(2654435761)) >> np.uint32(32 - 14)
    return buckets.astype(np.int64), np.searchsorted(offsets, at, "right") - 1


@dataclass(frozen=True)
class LanguageModel:
    """Log probabilities of letter triples for each language."""

    languages: list[str]
    log_probs: np.ndarray

    def log_likelihoods(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """For each text a log likelihood per language, and its number of triples."""
        buckets, rows = _triples(column)
        counts = np.bincount(rows, minlength=len(column))
        sums = np.stack([np.bincount(rows, p[buckets], minlength=len(column)) for p in self.log_probs], axis=1)
        return sums * (np.minimum(counts, INDEPENDENT_TRIPLES) / np.maximum(counts, 1))[:, None], counts


def language_code(named: Column) -> Column:
    """The language in a tag such as ``en`` or ``de-AT``, in lower case; empty where the text is no such tag."""
    return F.lower(F.regexp_extract(named, r"^\s*([A-Za-z]{2,3})(?:[-_]|\s*$)", 1))


def train_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Count the letter triples of all texts by declared language.

    Rows whose language is missing or no language tag are left out. Every language with letters of its
    own counts, however few texts declare it. Each task adds up its own texts
    first, so what is shuffled depends on the number of tasks and languages.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch["lang"].to_pylist(), object)
            for at in range(0, len(batch), 1_000):
                part = langs[at:at + 1_000]
                buckets, rows = _triples(batch["text"].slice(at, 1_000))
                for lang in set(part):
                    own = part == lang
                    totals[lang] = totals.get(lang, 0) + np.bincount(buckets[own[rows]], minlength=BUCKETS)
        for lang, total in totals.items():
            filled = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(filled), pa.string()), pa.array(filled), pa.array(total[filled])],
                ["lang", "bucket", "count"])

    rows = docs.select(language_code(F.col(lang_col)).alias("lang"), F.col(text_col).alias("text")).where("lang != ''")
    counts = rows.mapInArrow(count, "lang string, bucket long, count long").groupBy("lang", "bucket").agg(
        F.sum("count").alias("count"))
    found = counts.toPandas()
    languages = sorted(found["lang"].unique())
    table = np.zeros((len(languages), BUCKETS))
    table[np.searchsorted(languages, found["lang"]) if len(found) else [], found["bucket"]] = found["count"]
    return LanguageModel(languages, np.log((1 - UNSEEN) * table / table.sum(axis=1, keepdims=True) + UNSEEN / BUCKETS))


def _vote(languages: list[str], named: Column, right: float) -> Column:
    """Log odds for each language from a source that names one and is right so often; null says nothing."""
    wrong = (1 - right) / max(len(languages) - 1, 1)
    return F.array(*[F.when(named.isin(languages), F.when(named == lang, float(np.log(right))).otherwise(float(np.log(wrong))))
                     .otherwise(0.0) for lang in languages])


def _normalised(logs: Column) -> Column:
    """Probabilities from logarithms known up to a constant."""
    odds = F.transform(logs, lambda x: F.exp(x - F.array_max(logs)))
    return F.transform(odds, lambda x: x / F.aggregate(odds, F.lit(0.0), lambda a, b: a + b))


def identify_languages(rows: DataFrame, model: LanguageModel, keys: tuple[str, ...]) -> DataFrame:
    """``keys`` columns with the likeliest ``language``, its ``probability`` and whether it is ``accepted``.

    ``rows`` also holds ``text``, ``declared`` (a language tag), ``suffix``
    (the last part of the address), ``host`` and ``domain``; all may be null.
    Texts without letters are never accepted: they get the language that the
    other evidence suggests. Of equally likely languages the first by name
    counts. With a model of no languages every language is null.
    """
    checkpoint_root(rows.sparkSession)
    languages = model.languages
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def likelihoods(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1_000):
                part = batch.slice(at, 1_000)
                logs, counts = shared.value.log_likelihoods(part["text"])
                offsets = np.arange(len(part) + 1, dtype=np.int32) * len(languages)
                yield pa.RecordBatch.from_arrays(
                    [*[part[c] for c in kept], pa.ListArray.from_arrays(offsets, logs.ravel()), pa.array(counts > 0)],
                    [*kept, "logs", "has_letters"])

    kept = [*keys, "declared", "suffix", "host", "domain"]
    if not languages:
        return rows.select(*keys, F.lit(None).cast("string").alias("language"), F.lit(0.0).alias("probability"),
                           F.lit(False).alias("accepted"))
    schema = rows.select(*kept).schema.add("logs", ArrayType(DoubleType())).add("has_letters", "boolean")
    country = F.create_map(*[F.lit(x) for pair in SUFFIX_LANGUAGE.items() for x in pair])
    votes = (_vote(languages, language_code(F.col("declared")), DECLARED_RIGHT),
             _vote(languages, F.try_element_at(country, F.lower("suffix")), SUFFIX_RIGHT))
    own = rows.select(*kept, "text").mapInArrow(likelihoods, schema)
    for vote in votes:
        own = own.withColumn("logs", F.zip_with("logs", vote, lambda a, b: a + b))
    own = own.withColumn("own", _normalised(F.col("logs"))).select(*keys, "host", "domain", "logs", "own",
                                                                   "has_letters").checkpoint()

    sizes = range(len(languages))
    hosts = own.groupBy("host", "domain").agg(*[F.sum(F.col("own")[i]).alias(f"h{i}") for i in sizes])
    domains = hosts.groupBy("domain").agg(*[F.sum(f"h{i}").alias(f"d{i}") for i in sizes])
    everywhere = domains.agg(*[F.coalesce(F.sum(f"d{i}"), F.lit(0.0)) for i in sizes]).first()
    share = (np.array(everywhere) + 1) / (sum(everywhere) + len(languages))

    def smoothed(counts: list[Column], above: list[Column]) -> list[Column]:
        total = sum(counts[1:], counts[0])
        return [(c + PRIOR_ROWS * a) / (total + PRIOR_ROWS) for c, a in zip(counts, above, strict=True)]

    by_domain = smoothed([F.col(f"d{i}") for i in sizes], [F.lit(float(s)) for s in share])
    domains = domains.select(F.col("domain").alias("_domain"), *[p.alias(f"p{i}") for i, p in enumerate(by_domain)])
    same = hosts["domain"].eqNullSafe(domains["_domain"])
    by_host = smoothed([F.col(f"h{i}") for i in sizes], [F.col(f"p{i}") for i in sizes])
    priors = hosts.join(domains, same).select(F.col("host").alias("_host"), F.col("domain").alias("_domain"),
                                              F.array(*by_host).alias("prior"))
    at_host = own["host"].eqNullSafe(priors["_host"]) & own["domain"].eqNullSafe(priors["_domain"])
    fused = own.join(priors, at_host).withColumn(
        "final", _normalised(F.zip_with("logs", "prior", lambda a, b: a + F.log(b))))
    best = F.array_max("final")
    return fused.select(
        *keys, F.element_at(F.array(*[F.lit(x) for x in languages]), F.array_position("final", best).cast("int")).alias("language"),
        best.alias("probability"), (F.col("has_letters") & (best >= ACCEPTED)).alias("accepted"))


# What is not visible text. Every part that has begun also ends, at the latest with the page,
# so that one pass removes them all, however many are never closed.
_MARKUP = (r"(?is)<(?:script\b.*?(?:</script>|\z)|style\b.*?(?:</style>|\z)|!--.*?(?:-->|\z)|[a-z/!?][^>]*+>?)"
           r"|&#?\w+;")


def page_evidence(pages: DataFrame) -> DataFrame:
    """Visible text, declared language, address suffix, host and domain of web pages.

    As in browsers, a tag, script or comment that is never closed hides the
    rest of the page. The first ``html`` tag declares the language.
    """
    html = F.coalesce(F.col("html"), F.lit(""))
    text = F.regexp_replace(html, _MARKUP, " ")
    tag = F.regexp_extract(html, r"(?i)<html\b[^>]*+", 0)
    host = F.nullif(F.lower(F.regexp_extract("url", r"^\w+://(?:[^/@]*@)?([^/:?#]+)", 1)), F.lit(""))
    return pages.select(
        "page_id", text.alias("text"), F.nullif(F.regexp_extract(tag, r"(?i)\blang=[\"']?([\w-]+)", 1),
                                                F.lit("")).alias("declared"),
        F.substring_index(host, ".", -1).alias("suffix"), host.alias("host"),
        F.substring_index(host, ".", -2).alias("domain"))


def document_evidence(docs: DataFrame) -> DataFrame:
    """Documents as evidence: they declare a language, and their source stands for a host."""
    missing = F.lit(None).cast("string")
    return docs.select("doc_id", "text", F.col("lang").alias("declared"), missing.alias("suffix"),
                       F.col("source").alias("host"), missing.alias("domain"))


def languages_of_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document and every web page, from letters trained on all documents."""
    docs = read_table(spark, data_dir, "documents")
    rows = document_evidence(docs).unionByName(page_evidence(read_table(spark, data_dir, "pages")), allowMissingColumns=True)
    return identify_languages(rows, train_languages(docs), ("doc_id", "page_id"))
