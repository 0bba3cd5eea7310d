"""Removing byte strings that occur earlier in the corpus, by sorting suffixes around anchors.

A window is ``length`` consecutive bytes of a text.  Its anchor is the
ANCHOR bytes in it with the lowest hash, so equal windows have equal anchors
at the same distance.  Windows in a row with one anchor form a piece of text.
Pieces that occur again as a whole are found by counting them.  What is left
are windows shared by unequal pieces, which have an anchor in common.  The
suffixes that start at these anchors are sorted by Spark, on disk where they
exceed memory; from their order and common prefixes follow those of the
suffixes that start one byte before, and so on up to the windows' length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aircast.llm.steps import map_slices, store
from aircast.llm.wordscan import join_hashes, mix, text_buffers

#: Bytes of a repeated string, and of an anchor within it.
LENGTH, ANCHOR = 100, 32
#: Different pieces up to which those of one anchor are sorted together; the windows of more are counted one by one.
MOST_PIECES = 50_000
#: Texts are scanned in slices of about this many bytes.
SCAN_BYTES = 2 << 20

_BASE = np.uint64(0xD6E8FEB86659FD93)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_LOW = np.uint64(0xFFFFFFFF)
_LAST = (1 << 63) - 1


@dataclass
class Pieces:
    """Pieces of consecutive texts: the first and last window's start, the anchor's, and the text each belongs to."""

    data: np.ndarray
    offsets: np.ndarray
    first: np.ndarray
    last: np.ndarray
    anchor: np.ndarray
    text: np.ndarray
    length: int
    sums: np.ndarray
    inverses: np.ndarray

    def hash(self, start: np.ndarray, size: np.ndarray | int) -> np.ndarray:
        return mix((self.sums[start + size] - self.sums[start]) * self.inverses[start] + np.asarray(size, np.uint64))

    def ids(self) -> np.ndarray:
        return self.hash(self.first, self.last - self.first + self.length)

    def anchors(self) -> np.ndarray:
        return self.hash(self.anchor, min(ANCHOR, self.length))


def scan_pieces(texts: pa.Array, length: int) -> Pieces:
    """Cut every text into pieces; texts shorter than a window have none."""
    data, offsets = text_buffers(texts)
    n, gram = len(data), min(ANCHOR, length)
    powers = np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(n, _BASE)]))
    inverses = np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(n, _INVERSE)]))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_VALUES[data] * powers[:-1])])
    none = np.empty(0, np.int64)
    if n < length:
        return Pieces(data, offsets, none, none, none, none, length, sums, inverses)
    # The hash's upper half decides, and the place below it lets the leftmost of equal ones win.
    lowest = ((sums[gram:] - sums[:-gram]) * inverses[: n - gram + 1]) & ~_LOW | np.arange(n - gram + 1, dtype=np.uint64)
    have, wanted = 1, length - gram + 1
    while have < wanted:
        step = min(have, wanted - have)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        have += step
    inside = np.ones(len(lowest), bool)
    for end in offsets[1:-1].tolist():
        inside[max(end - length + 1, 0) : end] = False
    start = np.flatnonzero(inside)
    anchor = (lowest[start] & _LOW).astype(np.int64)
    new = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (np.diff(start) != 1)])) if len(start) else start
    first, last = start[new], start[np.append(new[1:], len(start)) - 1] if len(start) else start
    return Pieces(data, offsets, first, last, anchor[new], np.searchsorted(offsets, first, side="right") - 1, length, sums, inverses)


def _listed(pieces: Pieces, lists: pa.Array, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All (piece, place in the flattened lists) where the list of the piece's own text has its id."""
    values = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
    sizes = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    wanted = join_hashes(values, np.repeat(np.arange(len(lists)), sizes).astype(np.uint64))
    order = np.argsort(wanted, kind="stable")
    own = join_hashes(ids, pieces.text.astype(np.uint64))
    low, high = (np.searchsorted(wanted[order], own, side) for side in ("left", "right"))
    piece = np.repeat(np.arange(len(own)), high - low)
    place = np.arange(len(piece)) - np.repeat(np.cumsum(high - low) - (high - low), high - low) + low[piece]
    return piece, order[place]


def shared_windows(right: np.ndarray, left: np.ndarray, before: np.ndarray, windows: np.ndarray, doc: np.ndarray, length: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Windows that a document with a lower number has as well: pieces and distances from their anchors.

    ``right`` has the bytes from each piece's anchor on, as rows in ascending
    order, and ``left`` those before it, nearest first; both are filled up
    with zeros.  ``before`` of the latter are real, and ``windows`` is the
    piece's number of windows.  Suffixes that start one byte earlier are
    ordered by that byte and then as before, and their common prefixes are one
    byte longer than the least in between.
    """
    out = []
    unlike = right[1:] != right[:-1]
    prefix = np.append(0, np.where(unlike.any(1), unlike.argmax(1), length)) if len(right) else before
    suffix, gram = np.arange(len(right)), min(ANCHOR, length)
    for distance in range(length - gram + 1):
        # Windows at this distance from the anchor are equal if all their bytes are common.
        group = np.cumsum(prefix < length)
        has = (before[suffix] >= distance) & (before[suffix] - windows[suffix] < distance)
        own, group = suffix[has], group[has]
        if len(own):
            start = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
            lowest = np.repeat(np.minimum.reduceat(doc[own], start), np.diff(np.append(start, len(own))))
            later = own[doc[own] > lowest]
            out.append((later, np.full(len(later), distance)))
        # Only suffixes that share the anchor and all bytes since with another go on.
        apart = np.append(prefix < gram + distance, True)
        stay = np.flatnonzero((before[suffix] > distance) & ~(apart[:-1] & apart[1:]))
        if len(stay) < 2:
            break
        prefix = np.minimum.reduceat(prefix[: stay[-1] + 1], np.append(0, stay[:-1] + 1))
        suffix = suffix[stay]
        key = np.cumsum(prefix < gram + distance) * 256 + left[suffix, distance]
        order = np.argsort(key, kind="stable")
        spans = np.column_stack([order[:-1] + 1, order[1:] + 1]).ravel()
        same = key[order[1:]] == key[order[:-1]]
        between = np.minimum.reduceat(np.append(prefix, 0), spans)[::2]
        prefix, suffix = np.append(0, np.where(same, between + 1, 0)), suffix[order]
    return out


def _induce(length: int):
    """Work through sorted pieces, holding those of a few anchors at a time."""

    def resolve(part: pa.Table) -> pa.RecordBatch:
        part = part.combine_chunks()
        text = part["piece"].combine_chunks().cast(pa.large_binary())
        offsets = np.frombuffer(text.buffers()[1], np.int64)[text.offset : text.offset + len(text) + 1]
        data = np.append(np.frombuffer(text.buffers()[2], np.uint8), np.uint8(0))
        before, doc = (part[c].to_numpy().astype(np.int64) for c in ("before", "doc"))
        anchor, end = offsets[:-1] + before, offsets[1:]
        ahead = anchor[:, None] + np.arange(length)
        right = np.where(ahead < end[:, None], data[np.minimum(ahead, len(data) - 1)], 0)
        behind = anchor[:, None] - 1 - np.arange(max(int(before.max()), 1))
        left = np.where(behind >= offsets[:-1, None], data[np.maximum(behind, 0)], 0).astype(np.int64)
        found = shared_windows(right, left, before, end - offsets[:-1] - length + 1, doc, length)
        piece, distance = (np.concatenate(x) for x in zip(*found)) if found else (doc[:0], doc[:0])
        at = before[piece] - distance
        order = np.lexsort((at, piece))
        piece, at = piece[order], at[order]
        new = np.flatnonzero(np.append(True, (np.diff(piece) != 0) | (np.diff(at) != 1))) if len(at) else at
        rows = pa.array(piece[new])
        stop = at[np.append(new[1:], len(at)) - 1] if len(at) else at
        return pa.RecordBatch.from_pydict({"doc": part["doc"].combine_chunks().take(rows), "id": part["id"].combine_chunks().take(rows), "start": at[new].astype(np.int32), "stop": stop.astype(np.int32)})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            anchor = batch["anchor"].to_numpy()
            cut = int(np.flatnonzero(anchor == anchor[-1])[0])
            if held and (cut or held[-1]["anchor"][0].as_py() != anchor[0]):
                yield resolve(pa.Table.from_batches([*held, batch.slice(0, cut)]))
                held = []
            elif cut:
                yield resolve(pa.Table.from_batches([batch.slice(0, cut)]))
            held.append(batch.slice(cut))
        if held:
            yield resolve(pa.Table.from_batches(held))

    return run


def _windows_of_hot_anchors(pieces: DataFrame, length: int) -> DataFrame:
    """The same finding for anchors with too many pieces to sort together: each window is counted by itself."""
    each = F.transform(F.sequence(F.lit(1), F.octet_length("piece") - length + 1), lambda k: F.unhex(F.md5(F.substring("piece", k, F.lit(length)))))
    windows = pieces.select("doc", "id", F.posexplode(each).alias("start", "window"))
    lowest = windows.groupBy("window").agg(F.min("doc").alias("lowest"), F.max("doc").alias("highest")).where("lowest < highest")
    return windows.join(lowest, "window").where("doc > lowest").select("doc", "id", "start", F.col("start").alias("stop"))


def remove_repeated_strings(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Texts without the bytes of any ``length``-byte string that also starts earlier.

    Returns doc_id, n_bytes, n_removed, n_spans (runs of removed bytes) and
    kept, the other bytes.  Earlier means in a document with a lower doc_id or
    further left in the same text.  Strings are judged on the texts as given;
    they may overlap, never cross texts, and can cut a character in two.

    Null texts count as empty.  Rows that share a doc_id aren't earlier than
    each other; neither are those without one, which come after all others.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST)).alias("doc"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))

    def find(batch: pa.RecordBatch) -> dict:
        pieces = scan_pieces(batch["text"], length)
        return {"anchor": pieces.anchors().view(np.int64), "id": pieces.ids().view(np.int64), "doc": batch["doc"].take(pa.array(pieces.text))}

    found = store(map_slices(docs, find, "anchor long, id long, doc long", size=SCAN_BYTES), "pieces")
    kinds = store(found.groupBy("anchor", "id").agg(F.min("doc").alias("lowest"), F.max("doc").alias("highest")), "piece-kinds")
    # Windows of unequal pieces can only be equal if their anchors are; within one document they are compared on its text.
    contested = kinds.groupBy("anchor").agg(F.min("lowest").alias("least"), F.max("lowest").alias("most"), F.count("*").alias("pieces")).where("least < most").select("anchor", "pieces")
    open_ = store(kinds.join(contested, "anchor", "left").where("lowest < highest OR pieces > 1"), "open-pieces")
    told = found.join(open_, ["anchor", "id"]).select("doc", "id", (F.col("doc") > F.col("lowest")).alias("gone"), F.coalesce(F.col("pieces") > MOST_PIECES, F.lit(False)).alias("hot"), "pieces").where("gone OR pieces > 1")
    lists = [F.collect_set(F.when(yes, F.col("id"))).alias(name) for name, yes in (("gone", F.col("gone")), ("sort", ~F.col("gone") & ~F.col("hot")), ("count", ~F.col("gone") & F.col("hot")))]
    told = store(told.groupBy("doc").agg(*lists), "piece-lists")

    def spell(batch: pa.RecordBatch) -> dict:
        pieces = scan_pieces(batch["text"], length)
        ids, anchors = pieces.ids(), pieces.anchors()
        out = []
        for hot in (False, True):
            piece, _ = _listed(pieces, batch["count" if hot else "sort"], ids)
            # A piece that the text has twice is needed once.
            _, once = np.unique(join_hashes(ids[piece], pieces.text[piece].astype(np.uint64)), return_index=True)
            out.append(np.column_stack([piece[once], np.full(len(once), hot)]))
        piece, hot = np.concatenate(out).T
        raw = pieces.data.tobytes()
        spans = zip(pieces.first[piece].tolist(), (pieces.last[piece] + length).tolist())
        return {"anchor": anchors[piece].view(np.int64), "doc": batch["doc"].take(pa.array(pieces.text[piece])), "id": ids[piece].view(np.int64), "before": (pieces.anchor - pieces.first)[piece].astype(np.int32), "hot": hot.astype(bool), "piece": pa.array([raw[a:b] for a, b in spans], pa.binary())}

    asked = docs.join(told.where("size(sort) + size(count) > 0").select("doc", "sort", "count"), "doc")
    spelled = store(map_slices(asked, spell, "anchor long, doc long, id long, before int, hot boolean, piece binary", size=SCAN_BYTES), "piece-texts")
    suffixes = spelled.where("NOT hot").withColumn("suffix", F.expr("substring(piece, before + 1)")).repartition("anchor").sortWithinPartitions("anchor", "suffix").drop("suffix", "hot")
    shared = suffixes.mapInArrow(_induce(length), "doc long, id long, start int, stop int")
    shared = shared.union(_windows_of_hot_anchors(spelled.where("hot"), length))
    cuts = store(shared.groupBy("doc").agg(F.collect_list(F.struct("id", "start", "stop")).alias("cuts")), "piece-cuts")

    def remove(batch: pa.RecordBatch) -> dict:
        pieces = scan_pieces(batch["text"], length)
        ids, offsets = pieces.ids(), pieces.offsets
        change = np.zeros(len(pieces.data) + 1, np.int64)
        gone, _ = _listed(pieces, batch["gone"], ids)
        np.add.at(change, pieces.first[gone], 1)
        np.add.at(change, pieces.last[gone] + length, -1)
        cuts = [batch["cuts"].flatten().field(c) for c in ("id", "start", "stop")]
        piece, cut = _listed(pieces, pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(batch["cuts"].value_lengths().fill_null(0).to_numpy(zero_copy_only=False))), pa.int32()), cuts[0]), ids)
        start, stop = (x.to_numpy(zero_copy_only=False).astype(np.int64)[cut] for x in cuts[1:])
        np.add.at(change, pieces.first[piece] + start, 1)
        np.add.at(change, pieces.first[piece] + stop + length, -1)

        # Windows that the text itself has further left: only where it has an anchor more than once.
        own = join_hashes(pieces.anchors(), pieces.text.astype(np.uint64))
        _, place, times = np.unique(own, return_inverse=True, return_counts=True)
        again = np.flatnonzero(times[place] > 1) if len(own) else pieces.text
        size = (pieces.last - pieces.first)[again] + 1
        at = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + np.repeat(pieces.first[again], size)
        window = join_hashes(pieces.hash(at, length), np.repeat(pieces.text[again], size).astype(np.uint64))
        _, leftmost = np.unique(window, return_index=True)
        later = np.delete(at, leftmost)
        change[later] += 1
        change[later + length] -= 1

        covered = np.cumsum(change)[:-1] > 0
        begins = covered & ~np.append(False, covered[:-1])
        heads = offsets[:-1][np.diff(offsets) > 0]
        begins[heads] = covered[heads]
        total = lambda x: np.diff(np.append(0, np.cumsum(x))[offsets])
        removed = total(covered)
        kept = np.append(0, np.cumsum(np.diff(offsets) - removed))
        left = pa.LargeBinaryArray.from_buffers(pa.large_binary(), batch.num_rows, [None, pa.py_buffer(kept), pa.py_buffer(pieces.data[~covered])])
        return {"doc_id": batch["doc_id"], "n_bytes": np.diff(offsets), "n_removed": removed, "n_spans": total(begins), "kept": left.cast(pa.binary())}

    judged = docs.join(told.select("doc", "gone"), "doc", "left").join(cuts, "doc", "left")
    return map_slices(judged, remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary", size=SCAN_BYTES)


def documents_without_repeated_strings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document stands earlier in the corpus, and the digest of what is left."""
    cleaned = remove_repeated_strings(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
