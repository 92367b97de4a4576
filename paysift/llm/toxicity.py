"""Toxicity scores from a logistic model that treats group mentions alike.

A word model trained on labelled comments learns that the names of some
groups occur in abuse and then flags neutral mentions of them. Here every
labelled text that names a group gets counterfactual twins in which the name
is replaced by another one, and training penalises the squared change of the
score between a text and its twins. Weights are sparse, so a score rests on
few words however long the text is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.llm.text import text_buffer, without_punctuation, word_and_stem_hashes
from paysift.sources.tables import read_table

# Labelled rows the model is fitted on at most, the same choice in every run.
MAX_EXAMPLES = 8_000

# Words considered as features at most: those whose share differs most between the classes.
MAX_FEATURES = 4_096

THRESHOLD = 0.3

# Texts whose words are held in memory at once.
SCORED_ROWS = 250

# Names of groups that say nothing about tone by themselves: English, German, French and Spanish ones.
IDENTITY_TERMS = (
    "women", "men", "girls", "boys", "gay", "lesbian", "straight", "transgender", "black", "white", "asian",
    "african", "european", "american", "mexican", "christian", "christians", "jewish", "jews", "muslim",
    "muslims", "hindu", "buddhist", "atheist", "immigrants", "refugees", "disabled", "deaf", "blind",
    "frauen", "männer", "mädchen", "jungen", "schwule", "lesben", "schwarze", "weiße", "asiaten", "afrikaner",
    "europäer", "amerikaner", "türken", "christen", "juden", "muslime", "hindus", "buddhisten", "atheisten",
    "einwanderer", "flüchtlinge", "behinderte", "gehörlose", "blinde",
    "femmes", "hommes", "filles", "garçons", "gays", "lesbiennes", "noirs", "blancs", "asiatiques", "africains",
    "européens", "américains", "arabes", "chrétiens", "juifs", "musulmans", "hindous", "bouddhistes", "athées",
    "immigrés", "réfugiés", "handicapés", "sourds", "aveugles",
    "mujeres", "hombres", "chicas", "chicos", "homosexuales", "lesbianas", "negros", "blancos", "asiáticos",
    "africanos", "europeos", "americanos", "mexicanos", "gitanos", "cristianos", "judíos", "musulmanes", "hindúes",
    "budistas", "ateos", "inmigrantes", "refugiados", "discapacitados", "sordos", "ciegos",
)


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of the words and word beginnings that count.

    ``features`` holds their sorted hashes; each has one weight for occurring
    and a further one for occurring more than once.
    """

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, column: pa.Array) -> np.ndarray:
        """The probability that each text is toxic."""
        size = len(self.features)
        logits = np.full(len(column), self.bias)
        if size:
            hashes, rows = _hashed_words(column)
            at = np.minimum(np.searchsorted(self.features, hashes), size - 1)
            known = self.features[at] == hashes
            once, again = _once_and_again(rows[known] * size + at[known])
            logits += np.bincount(once // size, self.weights[once % size, 0], minlength=len(column))
            logits += np.bincount(again // size, self.weights[again % size, 1], minlength=len(column))
        return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))


# Inflected forms of a word share its beginning: lengths in bytes that count as features.
STEM_BYTES = (5, 6, 7)


def _hashed_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Even hashes of all words and word beginnings, and the row each is in; punctuation does not hide a word."""
    data, offsets = text_buffer(column)
    hashes, bounds = word_and_stem_hashes(without_punctuation(data), offsets, STEM_BYTES)
    rows = np.repeat(np.arange(len(column)), np.diff(bounds))
    return hashes.ravel() & ~np.uint64(1), np.tile(rows, len(hashes))


def _once_and_again(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys, and those among them that occur more than once."""
    keys, counts = np.unique(keys, return_counts=True)
    return keys, keys[counts > 1]


def _frequent(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The values that occur three times or more, in order, and how often."""
    values = np.sort(values)
    starts = np.flatnonzero(np.append(True, values[1:] != values[:-1])[:len(values)])
    counts = np.diff(np.append(starts, len(values)))
    often = counts > 2
    return values[starts[often]], counts[often]


def _fit(flat: np.ndarray, lengths: np.ndarray, toxic: np.ndarray, identity: np.ndarray, swap_penalty: float,
         sparsity: float, steps: int) -> ToxicityModel:
    """Proximal gradient descent on log loss, an L1 term and the counterfactual penalty."""
    n = max(len(lengths), 1)
    row_of = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
    words, present = _frequent(flat)
    in_toxic, counts = _frequent(flat[toxic[row_of] == 1])
    positives = np.zeros(len(words))
    found = np.isin(in_toxic, words, assume_unique=True)
    positives[np.searchsorted(words, in_toxic[found])] = counts[found]
    base = toxic.mean() if len(toxic) else 0.5
    lift = np.abs(positives - present * base) / np.sqrt(present * max(base * (1 - base), 1e-9) + 1)
    features = np.union1d(words[np.argsort(-lift, kind="stable")[:MAX_FEATURES]], identity)
    used = np.concatenate([np.flatnonzero(np.isin(flat[i:i + (1 << 20)], features)) + i
                           for i in range(0, len(flat), 1 << 20)] or [np.zeros(0, np.int64)])
    row_of, at = row_of[used], np.searchsorted(features, flat[used])

    # A twin of a text differs from it in two words: one name leaves, another comes.
    names = np.searchsorted(features, identity)
    mentions = np.bincount(at, minlength=len(features))[names].astype(float)
    twins = swap_penalty * mentions / n / max(len(names) - 1, 1)

    weights, bias = np.zeros(len(features)), np.log((base + 1e-3) / (1 - base + 1e-3))
    ahead, ahead_bias, momentum = weights, bias, 1.0
    widest = np.bincount(row_of, minlength=1).mean() + 1
    rate = 1 / (widest / 4 + 4 * len(names) * twins.max(initial=0))
    for _ in range(steps):
        logits = np.bincount(row_of, ahead[at], minlength=len(lengths)) + ahead_bias
        error = (1 / (1 + np.exp(-np.clip(logits, -30, 30))) - toxic) / n
        slope = np.bincount(at, error[row_of], minlength=len(features))
        change = ahead[names][:, None] - ahead[names][None, :]
        slope[names] += 2 * ((twins[:, None] + twins[None, :]) * change).sum(axis=1)
        moved = ahead - rate * slope
        new = np.sign(moved) * np.maximum(np.abs(moved) - rate * sparsity, 0)
        new_bias = ahead_bias - rate * error.sum()
        following = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        pull = (momentum - 1) / following
        ahead, ahead_bias = new + pull * (new - weights), new_bias + pull * (new_bias - bias)
        weights, bias, momentum = new, new_bias, following
    some = np.flatnonzero(weights)
    words, at = np.unique(features[some] & ~np.uint64(1), return_inverse=True)
    by_count = np.zeros((len(words), 2))
    by_count[at, (features[some] & np.uint64(1)).astype(int)] = weights[some]
    return ToxicityModel(words, by_count, float(bias))


def train_toxicity(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic", id_col: str = "doc_id",
                   identity_terms: tuple[str, ...] = IDENTITY_TERMS, swap_penalty: float = 10.0,
                   sparsity: float = 1e-4, steps: int = 400) -> ToxicityModel:
    """Fit the model on at most ``MAX_EXAMPLES`` labelled rows, chosen by a hash of their id.

    Rows without a label are left out; texts with the same set of words count
    once, so that copies do not outweigh the rest. Without any labelled row
    every text scores about 0.5.
    """
    chosen = (labelled.where(F.col(label_col).isNotNull())
              .select(F.lower(F.col(text_col)).alias("text"), F.col(label_col).cast("double").alias("toxic"),
                      F.xxhash64(F.col(id_col)).alias("key"))
              .orderBy("key", "toxic", F.length("text")).limit(MAX_EXAMPLES))

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A name counts as a whole word only: its beginnings would tell it from its twins.
        names = _hashed_words(pa.array([" ".join(identity_terms)]))[0]
        hidden = np.concatenate([names | np.uint64(1), names[len(identity_terms):]])
        seen, sets, labels = set(), [np.zeros(0, np.uint64)], []
        for batch in batches:
            for i, label in enumerate(batch["toxic"].to_pylist()):
                once, again = _once_and_again(_hashed_words(batch["text"].slice(i, 1))[0])
                found = np.concatenate([once, again | np.uint64(1)])
                key = int(found.sum(dtype=np.uint64)), label
                if key not in seen:
                    seen.add(key)
                    sets.append(found[~np.isin(found, hidden)])
                    labels.append(label)
        lengths, flat = np.array([len(s) for s in sets[1:]], np.int64), np.concatenate(sets)
        sets.clear()
        model = _fit(flat, lengths, np.array(labels, float), np.unique(names[:len(identity_terms)]), swap_penalty,
                     sparsity, steps)
        yield pa.RecordBatch.from_arrays(
            [pa.array([a.tobytes()], pa.binary()) for a in (model.features, model.weights, np.array([model.bias]))],
            ["features", "weights", "bias"])

    # The choice is small enough for one task, which sends back nothing but the model.
    fitted = chosen.select("text", "toxic").coalesce(1).mapInArrow(fit, "features binary, weights binary, bias binary").first()
    if fitted is None:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros((0, 2)), 0.0)
    return ToxicityModel(np.frombuffer(fitted["features"], np.uint64),
                         np.frombuffer(fitted["weights"], float).reshape(-1, 2), float(np.frombuffer(fitted["bias"])[0]))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text",
                   keep: tuple[str, ...] = ("doc_id",), score_col: str = "score") -> DataFrame:
    """``keep`` columns and a score from 0 to 1 for every row; null and empty texts get the base score."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["_text"]  # scored in slices: every word takes several times its size
            scores = [model.scores(texts.slice(at, SCORED_ROWS)) for at in range(0, len(texts), SCORED_ROWS)]
            scores = pa.array(np.concatenate([*scores, np.zeros(0)]))
            yield pa.RecordBatch.from_arrays([*[batch[c] for c in keep], scores], [*keep, score_col])

    source = docs.select(*keep, F.lower(F.col(text_col)).alias("_text"))
    schema = source.select(*keep).schema.add(score_col, "double")
    return source.mapInArrow(score, schema)


def held_out(id_col: str = "doc_id"):
    """The quarter of the ids that training never sees."""
    return F.crc32(F.col(id_col).cast("string")) % 4 == 2


def training_rows(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Labelled texts outside the held-out quarter.

    Both sides are cut down to the hashed choice of ids before they meet, so
    only a bounded number of texts moves.
    """
    chosen = (labels.where(~held_out() & F.col("toxic").isNotNull()).select("doc_id", "toxic")
              .orderBy(F.xxhash64("doc_id"), "toxic").limit(MAX_EXAMPLES))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document: a score, and 1 where it reaches 0.3."""
    docs = read_table(spark, data_dir, "documents")
    model = train_toxicity(training_rows(docs, read_table(spark, data_dir, "labels")))
    return score_toxicity(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
