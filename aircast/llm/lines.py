"""Removing lines that an earlier line of the corpus repeats, exactly or but for a few characters."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aircast.llm.edits import within_edits
from aircast.llm.steps import map_slices, store
from aircast.llm.wordscan import join_hashes, mix, text_buffers

#: Edits up to which two lines count as the same, and the length from which edits are allowed for.
MOST_EDITS, LEAST_CHARS = 2, 20

_BASES = np.uint64(0xD6E8FEB86659FD93), np.uint64(0xA0761D6478BD642F)
#: Whether each code point is white space; the last entry stands for all beyond.
_SPACE = np.array([chr(c).isspace() for c in range(0x3002)])


@dataclass
class Lines:
    """Lines of consecutive texts as spans of code points, with prefix sums for substring hashes."""

    points: np.ndarray
    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    number: np.ndarray
    sums: list[tuple[np.ndarray, np.ndarray]]

    def hash(self, start: np.ndarray, end: np.ndarray, base: int = 0) -> np.ndarray:
        sums, inverse = self.sums[base]
        return mix((sums[end] - sums[start]) * inverse[start] + (end - start).astype(np.uint64))

    def only(self, mine: np.ndarray) -> Lines:
        return replace(self, start=self.start[mine], end=self.end[mine], text=self.text[mine], number=self.number[mine])

    def blank(self) -> np.ndarray:
        """Whether each line is empty or white space."""
        inked = np.concatenate([[0], np.cumsum(~_SPACE[np.minimum(self.points, len(_SPACE) - 1)])])
        return inked[self.end] == inked[self.start]


def _prefix_sums(points: np.ndarray, base: np.uint64) -> tuple[np.ndarray, np.ndarray]:
    n = len(points) + 1
    inverse = np.uint64(pow(int(base), -1, 1 << 64))
    powers, inverses = (np.cumprod(np.concatenate([[np.uint64(1)], np.full(n - 1, x)])) for x in (base, inverse))
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(points.astype(np.uint64) + np.uint64(1)) * powers[:-1])]), inverses


def scan_lines(texts: pa.Array, least: int, bases: int = 1) -> Lines:
    """The lines of at least ``least`` characters, numbered within their text."""
    data, offsets = text_buffers(texts)
    at = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
    points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    breaks = np.flatnonzero(points == 10)
    start = np.sort(np.concatenate([at[:-1], breaks + 1]), kind="stable")
    # A text that ends with a line break has an empty last line, whose start is also the next text's.
    text = np.sort(np.concatenate([np.arange(len(at) - 1), np.searchsorted(at, breaks, side="right") - 1]))
    stop = np.concatenate([start[1:], [len(points)]])
    end = np.where(np.append(text[1:] == text[:-1], False), stop - 1, at[1:][text]) if len(text) else stop[:0]
    first = np.searchsorted(text, text)
    long = end - start >= least
    return Lines(points, start[long], end[long], text[long], (np.arange(len(text)) - first)[long], [_prefix_sums(points, b) for b in _BASES[:bases]])


def _segments(length: np.ndarray, parts: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Start and length of each of ``parts`` nearly equal segments."""
    edges = [length * k // parts for k in range(parts + 1)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def letter_parities(lines: Lines) -> np.ndarray:
    """For each line, 64 bits: whether it has an odd number of the characters that fall to each bit.

    A replaced character changes two bits at most, an inserted or deleted one changes one.
    """
    # The remainder by 61 gives each Latin letter a bit that no other letter has.
    bits = np.uint64(1) << (lines.points.astype(np.uint64) % np.uint64(61))
    until = np.concatenate([np.zeros(1, np.uint64), np.bitwise_xor.accumulate(bits)])
    return until[lines.end] ^ until[lines.start]


def line_keys(lines: Lines, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys under which lines within ``most`` edits meet: key, line and how many characters shorter the line sought is.

    Keys by which a line itself is found have -1 in place of that number.

    Of a line cut into one segment more than there may be edits, one segment
    stays whole.  Each line is stored under its segments, and looks for lines
    of its length or up to ``most`` shorter under those of its substrings
    that can face such a segment when the edits before and after it are counted.
    """
    length, out = lines.end - lines.start, []
    for shorter in range(most + 1):
        other = length - shorter
        for part, (begin, size) in enumerate(_segments(other, most + 1)):
            low, high = max(-part, shorter - most + part), min(part, shorter + most - part)
            for move in range(low, high + 1):
                at = lines.start + begin + move
                fits = (begin + move >= 0) & (begin + move + size <= length)
                tag = (other * (most + 1) + part).astype(np.uint64)
                key = join_hashes(lines.hash(np.where(fits, at, 0), np.where(fits, at + size, 0)), tag)
                out.append((key[fits], np.flatnonzero(fits), np.full(fits.sum(), shorter if shorter or move else -1, np.int8)))
    return tuple(np.concatenate(x) for x in zip(*out))


def _near_lines(docs: DataFrame, kinds: DataFrame, most: int, least: int) -> DataFrame:
    """Kinds of line (id) that resemble one with an earlier first place."""
    places = kinds.groupBy(F.col("first.doc_id").alias("doc_id")).agg(F.collect_list("first.line").alias("wanted"))

    def chosen(batch: pa.RecordBatch) -> tuple[Lines, np.ndarray]:
        lines = scan_lines(batch["text"], least, 2)
        wanted = batch["wanted"]
        row = np.repeat(np.arange(batch.num_rows), wanted.value_lengths().to_numpy())
        mine = np.isin(lines.text * (1 << 32) + lines.number, row * (1 << 32) + wanted.flatten().to_numpy())
        lines = lines.only(mine)
        return lines, join_hashes(lines.hash(lines.start, lines.end), lines.hash(lines.start, lines.end, 1)).view(np.int64)

    def keys(batch: pa.RecordBatch) -> dict:
        lines, ids = chosen(batch)
        key, line, shorter = line_keys(lines, most)
        return {"key": key.view(np.int64), "id": ids[line], "odd": letter_parities(lines).view(np.int64)[line], "shorter": shorter}

    def spelled(batch: pa.RecordBatch) -> dict:
        lines, ids = chosen(batch)
        spans = zip(lines.start.tolist(), lines.end.tolist())
        return {"id": ids, "line": pa.array([lines.points[a:b].tobytes() for a, b in spans], pa.binary())}

    found = store(map_slices(docs.join(places, "doc_id"), keys, "key long, id long, odd long, shorter tinyint"), "line-keys")
    stored, probing = found.where("shorter < 0").select("key", F.col("id").alias("a"), F.col("odd").alias("odd_a")), found.select("key", F.col("id").alias("b"), F.col("odd").alias("odd_b"), "shorter")
    # Lines that share a segment but differ in many letters are told apart here, before any pair is listed.
    alike = F.bit_count(F.col("odd_a").bitwiseXOR(F.col("odd_b"))) <= 2 * most
    # Two lines of one length would find each other, so only one of them looks for the other.
    pairs = store(stored.join(probing, "key").where(((F.col("shorter") > 0) | (F.col("a") < F.col("b"))) & alike).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "line-pairs")

    met = store(kinds.join(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "id", "left_semi"), "lines-met")
    places = met.groupBy(F.col("first.doc_id").alias("doc_id")).agg(F.collect_list("first.line").alias("wanted"))
    texts = store(map_slices(docs.join(places, "doc_id"), spelled, "id long, line binary"), "line-texts").dropDuplicates(["id"]).join(met.select("id", "first"), "id")

    def close(batches):
        for batch in batches:
            a, b = ([np.frombuffer(x, np.uint32) for x in batch[c].to_pylist()] for c in ("line_a", "line_b"))
            good = np.concatenate([within_edits(a[i : i + 2000], b[i : i + 2000], most) for i in range(0, len(a), 2000)] or [np.empty(0, bool)])
            yield pa.RecordBatch.from_pydict({"id": batch["later"].filter(pa.array(good))})

    both = pairs.join(texts.toDF("a", "line_a", "first_a"), "a").join(texts.toDF("b", "line_b", "first_b"), "b")
    later = F.when(F.col("first_a") < F.col("first_b"), F.col("b")).otherwise(F.col("a")).alias("later")
    return both.select("line_a", "line_b", later).mapInArrow(close, "id long").distinct()


def remove_repeated_lines(docs: DataFrame, most_edits: int = MOST_EDITS, least_chars: int = LEAST_CHARS) -> DataFrame:
    """Texts without lines that come earlier in the corpus: doc_id, n_lines, n_removed and kept.

    A line goes if one at an earlier place (doc_id, then line) is the same but
    for ``most_edits`` inserted, deleted or replaced characters.  Lines under
    ``least_chars`` characters go only if an earlier one is exactly the same,
    as few edits turn them into other words; blank ones among them set
    paragraphs apart and stay.  Each different line is compared once, however
    often it occurs.

    A null or empty text has one empty line and stays as it is.  Documents
    without doc_id stay whole; rows that repeat a doc_id and a text lose the same lines.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))

    def lines(batch: pa.RecordBatch) -> dict:
        found = scan_lines(batch["text"], min(least_chars, 1), 2)
        found = found.only((found.end - found.start >= least_chars) | ~found.blank())
        both = [found.hash(found.start, found.end, k) for k in (0, 1)]
        return {"doc_id": batch["doc_id"].take(pa.array(found.text)), "line": found.number.astype(np.int32), "id": join_hashes(*both).view(np.int64)}

    places = store(map_slices(docs.where("doc_id IS NOT NULL"), lines, "doc_id long, line int, id long"), "lines")
    kinds = store(places.groupBy("id").agg(F.min(F.struct("doc_id", "line")).alias("first"), F.count("*").alias("n")), "line-kinds")
    near = _near_lines(docs.where("doc_id IS NOT NULL"), kinds, most_edits, least_chars).withColumn("near", F.lit(True))
    judged = store(kinds.join(near, "id", "left").where("near OR n > 1").select("id", "first", F.coalesce("near", F.lit(False)).alias("near")), "line-verdicts")
    gone = places.join(judged, "id").where("near OR first <> struct(doc_id, line)").groupBy("doc_id").agg(F.collect_set("line").alias("gone"))
    joined = docs.join(gone, "doc_id", "left")

    def without(batch: pa.RecordBatch) -> dict:
        kept, total, removed = [], [], []
        for text, gone in zip(batch["text"].to_pylist(), batch["gone"].to_pylist()):
            drop = set(gone or ())
            own = (text or "").split("\n")
            total.append(len(own))
            kept.append("\n".join(x for i, x in enumerate(own) if i not in drop) if drop else text)
            removed.append(len(drop))
        return {"doc_id": batch["doc_id"], "n_lines": pa.array(total, pa.int64()), "n_removed": pa.array(removed, pa.int64()), "kept": pa.array(kept, pa.string())}

    return map_slices(joined, without, "doc_id long, n_lines long, n_removed long, kept string")


def documents_without_repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lines of every document that repeat an earlier one, and the digest of what is left."""
    cleaned = remove_repeated_lines(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return cleaned.select("doc_id", "n_lines", "n_removed", F.sha2(F.coalesce("kept", F.lit("")), 256).alias("kept_sha256"))
