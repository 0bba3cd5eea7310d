"""From raw documents to a training mix: judged, cleaned of repeats and benchmark items, then interleaved.

Each stage takes the documents that the one before kept and returns those it
keeps, with the same columns; the last adds each document's place in the mix.
Columns beside doc_id, text, source and n_chars can have any names, except
that the mix replaces its own three.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aircast.llm import leaks, lines, mixing, near, quality
from aircast.llm.steps import store


def _without(docs: DataFrame, found: DataFrame) -> DataFrame:
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts.

    Null and empty texts are judged like any other.  Of rows that share a
    doc_id all go if one is rejected; rows without one stay.
    """
    scores = quality.score_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return _without(docs, scores.where(F.col("score") < quality.LEAST_SCORE))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without lines that an earlier document has; documents of which no word is left go.

    Null and empty texts stay as they are.  So do rows without doc_id and rows
    that share one, as "earlier" means nothing among them.
    """
    shared = docs.groupBy("doc_id").count().where("count > 1 AND doc_id IS NOT NULL").select("doc_id", F.lit(True).alias("shared"))
    marked = docs.select(F.struct("*").alias("row"), "doc_id", "text").join(store(shared, "shared-ids"), "doc_id", "left")
    kept = lines.remove_repeated_lines(marked.where("shared IS NULL").select("doc_id", "text")).where("n_removed > 0").select("doc_id", "kept")
    cut = marked.join(kept, "doc_id", "left").where(F.col("kept").isNull() | F.col("kept").rlike(r"(?U)\S"))
    text = F.coalesce("kept", "text")
    new = {"text": text, "n_chars": F.length(text).cast("long")}
    return cut.select(*[new.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, that with the lowest doc_id.

    Of identical rows one stays.  Null and blank texts and rows without doc_id all stay.
    """
    return near.keep_first_of_groups(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item.

    Null and empty texts hold none.  Of rows that share a doc_id all go if one
    holds an item; rows without one stay.
    """
    return _without(docs, leaks.find_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with their place in the mix of sources, also null texts, repeated rows and rows without a source."""
    return mixing.mix_sources(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", keep_one_of_each_group),
    ("benchmark decontamination", drop_leaks),
    ("source mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's rows are stored before the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
