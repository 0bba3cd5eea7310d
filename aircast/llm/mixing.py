"""Interleaving the documents of several sources in proportion to target weights."""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from fractions import Fraction
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aircast.session import ship_package

#: Part of the slots that sources without a weight share, if others have one.
UNWEIGHTED = Fraction(1, 1000)
#: Characters of text in a block, the unit that is scheduled.
BLOCK_CHARS = 1 << 20
#: Blocks numbered in one task, so that a large source is spread over many.
PART_BLOCKS = 64


def exact_weights(weights: dict[str, float]) -> dict[str, int]:
    """Whole numbers in exactly the proportions of the weights; sources without one get equal parts of ``UNWEIGHTED``."""
    exact = {s: Fraction(w) for s, w in weights.items() if w > 0}
    if without := [s for s in weights if s not in exact]:
        rest = sum(exact.values()) * UNWEIGHTED / (1 - UNWEIGHTED) or Fraction(1)
        exact |= dict.fromkeys(without, rest / len(without))
    unit = math.lcm(*{w.denominator for w in exact.values()})
    return {s: int(w * unit) for s, w in exact.items()}


def schedule(weights: dict[str, float], blocks: dict[str, int]) -> Iterator[tuple[str, int, int]]:
    """Source, number and slot of every block, by slot; earliest deadline first.

    With a part p of all slots, block i of a source may run from slot
    floor(i / p) on and must have run before slot ceil((i + 1) / p).  Always
    running the released block with the nearest deadline meets every deadline,
    so at any slot each source that lasts has had less than one block more or
    less than its part.  Slots of sources that have ended can stay empty.

    Takes a few microseconds a block, and memory only for one block a source.
    """
    # Whole numbers keep releases and deadlines exact however many slots there are.
    part = exact_weights(weights)
    total = sum(part.values())
    waiting = [(0, source, 0) for source in sorted(part) if blocks[source] > 0]
    released: list[tuple[int, str, int]] = []
    slot = 0
    while waiting or released:
        if not released:
            slot = max(slot, waiting[0][0])
        while waiting and waiting[0][0] <= slot:
            _, source, block = heapq.heappop(waiting)
            heapq.heappush(released, (-(-(block + 1) * total // part[source]), source, block))
        _, source, block = heapq.heappop(released)
        yield source, block, slot
        if block + 1 < blocks[source]:
            heapq.heappush(waiting, ((block + 1) * total // part[source], source, block + 1))
        slot += 1


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, temperature: float = 0.5, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """All rows of ``docs`` with their place in the mix: slot, block and place.

    Each source's documents are dealt at random into blocks of about
    ``block_chars`` characters; blocks take the slots that their source's
    weight gives them.  Reading by (slot, place) follows the weights to
    within a block for as long as every source lasts; afterwards the others
    go on in their proportions, and no row is left out or repeated.

    ``weights`` maps sources to shares of the text; sources it lacks share one
    slot in a thousand.  Without it, a source counts by its size to the power of
    ``temperature``.  Documents without a source form one of their own; null
    texts count as empty.  Input columns called slot, block or place are replaced.
    """
    ship_package(docs.sparkSession)
    kept = [c for c in docs.columns if c not in ("slot", "block", "place")]
    name, size = F.coalesce(F.col("source").cast("string"), F.lit("(none)")), F.coalesce(F.length(F.col("text").cast("string")), F.lit(0)) + 1
    # The input row travels as one value, so that its columns can have any names.
    sized = docs.select(F.struct(*kept).alias("row"), "doc_id", name.alias("_name"), size.alias("_size"))
    # Only sources of more than one part are listed, at most one for each PART_BLOCKS blocks of the input.
    parts = sized.groupBy("_name").agg(F.ceil(F.sum("_size") / (block_chars * PART_BLOCKS)).alias("_parts")).where("_parts > 1")
    known = sized.join(F.broadcast(parts), "_name", "left").withColumn("_part", F.pmod(F.xxhash64("doc_id", F.lit("part")), F.coalesce("_parts", F.lit(1))))
    within = Window.partitionBy("_name", "_part").orderBy("_order", "doc_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    dealt = known.withColumn("_order", F.xxhash64("doc_id")).withColumn("_before", F.sum("_size").over(within) - F.col("_size")).withColumn("_block", F.floor(F.col("_before") / block_chars))

    # Number the blocks of a source through its parts.  A part's blocks follow from its size, so only one row a part is sorted.
    counts = known.groupBy("_name", "_part").agg(F.sum("_size").alias("_chars"), F.ceil(F.sum("_size") / block_chars).alias("_blocks"))
    earlier = Window.partitionBy("_name").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_blocks").over(earlier), F.lit(0)))

    def slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size, blocks = {}, {}
        for batch in batches:
            for source, chars, n in zip(*(c.to_pylist() for c in batch.columns)):
                size[source], blocks[source] = chars, n
        wanted = {s: weights.get(s, 0.0) if weights else n**temperature for s, n in size.items()}
        planned = schedule(wanted, blocks)
        while some := list(islice(planned, 50_000)):
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*some)], ["_name", "_number", "_slot"])

    # One row a source goes in and one a block comes out, in order of slots.
    sources = counts.groupBy("_name").agg(F.sum("_chars").alias("_chars"), F.sum("_blocks").alias("_blocks")).repartition(1)
    planned = sources.mapInArrow(slots, "_name string, _number long, _slot long")
    numbered = offsets.select("_name", "_part", "_offset", F.explode(F.sequence("_offset", F.col("_offset") + F.col("_blocks") - 1)).alias("_number"))
    places = numbered.join(planned, ["_name", "_number"]).groupBy("_name", "_part").agg(F.min("_offset").alias("_offset"), F.sort_array(F.collect_list("_slot")).alias("_slots"))
    return dealt.join(places, ["_name", "_part"]).select(
        "row.*",
        F.get("_slots", F.col("_block").cast("int")).alias("slot"),
        (F.col("_offset") + F.col("_block")).cast("long").alias("block"),
        (F.col("_before") - F.col("_block") * block_chars).cast("long").alias("place"),
    )


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's place in a mix in which a source counts by the square root of its size."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return mix_sources(docs).select("doc_id", "source", "slot", "block", "place")
