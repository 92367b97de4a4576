"""From crawled documents to a training mix, in five stages.

Documents without a recognisable language go first, then toxic ones; of
near-duplicates one stays; documents that hold benchmark items go; and the
rest is mixed so that every source comes near its target share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.functions.joins import join_small
from paysift.llm import decontamination, language, mixing, partenum, toxicity
from paysift.session import work_dir
from paysift.sources.tables import read_table


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose id is not among the rejected ones."""
    return join_small(docs, rejected.select("doc_id").distinct(), ["doc_id"], "left_anti")


def keep_identified_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters or without a language that is more likely than not.

    Where no document with letters declares a language there is nothing to learn
    from, and all that have letters stay.
    """
    model = language.train_languages(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language.identify_languages(language.document_evidence(docs), model, ("doc_id",))
    return _without(docs, found.where(~F.col("accepted")))


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that score as toxic under a model trained on the labelled ones.

    Unless the labelled documents hold both toxic and other ones there is nothing
    to learn from, and all documents stay.
    """
    examples = toxicity.training_rows(docs, read_table(spark, data_dir, "labels"))
    if examples.select("toxic").distinct().count() < 2:
        return docs
    model = toxicity.train_toxicity(examples)
    scored = toxicity.score_toxicity(docs, model, keep=tuple(docs.columns), score_col="_toxicity")
    return scored.where(F.col("_toxicity") < toxicity.THRESHOLD).drop("_toxicity")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates, and one row of each id."""
    repeated = docs.groupBy("doc_id").count().where("count > 1").select("doc_id")
    once = _without(docs, repeated).unionByName(
        join_small(docs, repeated, ["doc_id"], "left_semi").dropDuplicates(["doc_id"]))
    groups = partenum.near_duplicates(docs)
    return _without(once, groups.where("component_id != doc_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark."""
    return _without(docs, decontamination.find_benchmark_items(docs, read_table(spark, data_dir, "benchmark")))


def mix_to_targets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source comes near its target; ``copy`` numbers the repeats."""
    taken = mixing.mix_sources(docs).where("copies > 0").select("doc_id", "copies")
    mixed = join_small(docs.drop("copies", "copy"), taken, ["doc_id"])
    return mixed.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).drop("copies")


STAGES = [
    ("language identification", keep_identified_languages),
    ("toxicity", drop_toxic),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_to_targets),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is written and read again."""
    docs, folder = read_table(spark, data_dir, "documents"), work_dir(spark, "corpus")
    for place, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{place}")
        docs = spark.read.parquet(f"{folder}/{place}")
    return docs
