"""What each filter of a chain removes, in every order in which the chain could run."""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: The filter that drops texts an earlier document has; it needs the whole table, the others only the text.
COPIES = "E"
#: What is counted at each step of an order.
MEASURES = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")


def text_filters(text: Column) -> dict[str, Column]:
    """Conditions under which a text fails, by the filter's letter: short, repetitive, shouting, or with markup signs."""
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    return {
        "A": F.size(words) < 100,
        "B": 100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
        "C": 100 * F.length(F.regexp_replace(text, "[^A-Z]+", "")) > 10 * F.length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }


def failure_cells(docs: DataFrame, labels: DataFrame, filters: dict[str, Column]) -> DataFrame:
    """Documents with the same failures, counted: part (the language), mask, good, toxic and n.

    ``filters`` has conditions on the column ``text``; each is evaluated once
    per document and sets one bit of the mask, in the given order.  The bit
    after theirs says whether a document with a lower doc_id has the same text.
    Copies are summed before they meet, so a text that a third of all rows
    have moves a few rows per task.
    """
    mask = sum((fails.cast("int") * (1 << bit) for bit, fails in enumerate(filters.values())), F.lit(0))
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("part"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    marked = texts.select("doc_id", "part", F.unhex(F.md5("text")).alias("copy"), mask.alias("mask"))
    judged = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(*[F.max(F.coalesce(F.col(c) == 1, F.lit(False))).alias(name) for c, name in (("quality", "good"), ("toxic", "toxic"))])
    known = marked.join(judged, "doc_id", "left").na.fill(False, ["good", "toxic"])

    same = ["copy", "part", "mask", "good", "toxic"]
    rows = known.groupBy("doc_id", *same).agg(F.count("*").alias("n")).withColumn("nameless", F.isnull("doc_id"))
    copies = rows.groupBy("nameless", *same).agg(F.sum("n").alias("n"), F.min(F.struct("doc_id", "n")).alias("first"))
    lowest = F.min("first.doc_id").over(Window.partitionBy("copy"))
    firsts = F.when(F.col("nameless"), F.col("n")).when(F.col("first.doc_id") == lowest, F.col("first.n")).otherwise(0)
    split = copies.withColumn("firsts", firsts)
    both = F.array(F.struct(F.col("mask"), F.col("firsts").alias("n")), F.struct((F.col("mask") + (1 << len(filters))).alias("mask"), (F.col("n") - F.col("firsts")).alias("n")))
    cells = split.select("part", "good", "toxic", F.inline(both))
    return cells.where("n > 0").groupBy("part", "mask", "good", "toxic").agg(F.sum("n").alias("n"))


def audit_orders(cells: DataFrame, letters: str) -> DataFrame:
    """Every order of the filters, step by step: part, filter_order, step, MEASURES and shapley.

    Each cell's mask is folded along every order: a document is removed at its
    first failing filter and redundant at later ones.  That gives one struct
    per order and step, weighted by the cell's documents; the cells of a part,
    of which there are at most four per mask, are added element by element.
    ``shapley`` is what a filter removes, summed over all orders.
    """
    orders = ["".join(p) for p in permutations(letters)]
    mask, n = F.col("mask"), F.col("n")
    none = F.lit(0).cast("long")
    steps = "array<struct<" + ",".join(f"{m}:bigint" for m in MEASURES) + ">>"

    def step(state: Column, letter: Column) -> Column:
        fails = F.getbit(mask, F.instr(F.lit(letters), letter) - 1) == 1
        alive = state["alive"]
        count = lambda yes: F.when(yes, n).otherwise(none)
        removed = alive & fails
        now = F.struct(count(alive & ~fails), count(removed), count(~alive & fails), count(fails & (F.bit_count(mask) == 1)), count(removed & F.col("good")), count(removed & F.col("toxic")))
        return F.struct((alive & ~fails).alias("alive"), F.concat(state["steps"], F.array(now).cast(steps)).alias("steps"))

    start = F.struct(F.lit(True).alias("alive"), F.array().cast(steps).alias("steps"))
    fold = lambda order: F.aggregate(F.split(order, ""), start, step, lambda state: state["steps"])
    folded = cells.select("part", F.flatten(F.transform(F.lit(orders), fold)).alias("steps"))

    zeros = F.array_repeat(F.struct(*[none.alias(m) for m in MEASURES]), len(orders) * len(letters))
    add = lambda a, b: F.zip_with(a, b, lambda x, y: F.struct(*[(x[m] + y[m]).alias(m) for m in MEASURES]))
    merged = folded.groupBy("part").agg(F.aggregate(F.collect_list("steps"), zeros, add).alias("steps"))

    order = F.get(F.lit(orders), F.floor(F.col("pos") / len(letters)).cast("int"))
    listed = merged.select("part", F.posexplode("steps").alias("pos", "at")).select("part", order.alias("filter_order"), (F.col("pos") % len(letters) + 1).alias("step"), "at.*")
    letter = F.substring("filter_order", F.col("step"), F.lit(1))
    return listed.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", letter)))


def document_filter_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What five filters remove from the documents of each language, in all 120 orders.

    Null texts and languages count as empty.  A document without doc_id is no
    copy and makes none; rows that share a doc_id aren't copies of each other.
    Of several labels for one document any 1 counts.  Without documents there are no rows.
    """
    docs, labels = (spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("documents", "labels"))
    filters = text_filters(F.col("text"))
    return audit_orders(failure_cells(docs, labels, filters), "".join(filters) + COPIES)
