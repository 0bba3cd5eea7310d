"""Removing passages that occur more than once, within a text or in different texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aircast.llm.steps import map_slices, store
from aircast.llm.wordscan import Words, scan_words, sequence_hashes, sequence_starts

#: Words in a passage, and the length from which doubling starts at least.
PASSAGE_WORDS = 35
SHORTEST = 12


def lengths(passage: int) -> list[int]:
    """Window lengths, each at most twice the one before, up to the passage's."""
    out = [passage]
    while out[0] >= 2 * SHORTEST:
        out.insert(0, -(-out[0] // 2))
    return out


def _chosen(hashes: np.ndarray, starts: np.ndarray, length: int, passage: int) -> np.ndarray:
    """For each passage window, the place of its shorter window with the lowest hash.

    Equal passages choose the same one, so a passage that occurs twice has a
    chosen window that occurs twice, and only the chosen ones need counting.
    """
    if length == passage or not len(starts):
        return starts
    places = np.lib.stride_tricks.sliding_window_view(hashes, passage - length + 1).argmin(1)
    return starts + places[starts]


def _alive(words: Words, starts: np.ndarray, length: int, passage: int, repeated: pa.Array) -> np.ndarray:
    """The passage windows whose chosen window of ``length`` words is among the repeated ones."""
    known = np.unique(repeated.flatten().to_numpy(zero_copy_only=False)).view(np.uint64)
    if not len(known) or not len(starts):
        return starts[:0]
    hashes = sequence_hashes(words.hash, length)
    return starts[np.isin(hashes[_chosen(hashes, starts, length, passage)], known)]


def _windows(docs: DataFrame, length: int, shorter: int | None, passage: int) -> DataFrame:
    """Windows of ``length`` words to count: (gram, doc_id, n), from passages that survived the shorter length."""

    def find(batch: pa.RecordBatch) -> dict:
        words = scan_words(batch["text"])
        starts = sequence_starts(words, passage)
        if shorter:
            starts = _alive(words, starts, shorter, passage, batch["repeated"])
        hashes = sequence_hashes(words.hash, length)
        at = np.unique(_chosen(hashes, starts, length, passage))
        text = words.text[at] if len(at) else at
        order = np.lexsort((hashes[at], text)) if len(at) else at
        gram, text = hashes[at][order], text[order]
        new = np.flatnonzero(np.concatenate([[True], (gram[1:] != gram[:-1]) | (text[1:] != text[:-1])])) if len(at) else at
        return {"gram": gram[new].view(np.int64), "doc_id": batch["doc_id"].take(pa.array(text[new])), "n": np.diff(np.append(new, len(gram))).astype(np.int32)}

    return map_slices(docs, find, "gram long, doc_id long, n int")


def _repeated_by_document(windows: DataFrame, name: str) -> DataFrame:
    """For each document, the windows it has that occur at least twice anywhere."""
    often = store(windows.groupBy("gram").agg(F.sum("n").alias("n")).where("n > 1").select("gram"), f"{name}-repeated")
    return windows.join(often, "gram", "left_semi").groupBy("doc_id").agg(F.collect_list("gram").alias("repeated"))


def remove_repeated_passages(docs: DataFrame, passage: int = PASSAGE_WORDS) -> DataFrame:
    """Texts without the words of any passage of ``passage`` words that occurs more than once.

    Returns doc_id, n_words, n_removed and kept, the other words joined by
    spaces.  All occurrences go, the first included; they are judged on the
    texts as given.

    Windows of about half the length are counted first.  Only where these
    repeat are they doubled and counted again, so that each length works on
    what the one before left.  Window hashes have 64 bits.  Null and empty
    texts have no words.  Rows that repeat a doc_id are texts of their own;
    one without doc_id counts as an occurrence but keeps its words.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    levels, known = lengths(passage), docs
    for shorter, length in zip([None, *levels], levels):
        windows = store(_windows(known, length, shorter, passage), f"windows-{length}")
        known = docs.join(_repeated_by_document(windows, f"windows-{length}"), "doc_id", "left")

    def remove(batch: pa.RecordBatch) -> dict:
        words = scan_words(batch["text"])
        starts = _alive(words, sequence_starts(words, passage), passage, passage, batch["repeated"])
        change = np.zeros(len(words.hash) + 1, np.int64)
        change[starts] += 1
        np.add.at(change, starts + passage, -1)
        gone = np.cumsum(change)[:-1] > 0
        total = np.concatenate([[0], np.cumsum(gone)])[words.first]
        return {"doc_id": batch["doc_id"], "n_words": np.diff(words.first), "n_removed": np.diff(total), "kept": joined(words, ~gone)}

    return map_slices(known, remove, "doc_id long, n_words long, n_removed long, kept string")


def joined(words: Words, keep: np.ndarray) -> pa.Array:
    """Each text's kept words joined by one space."""
    start, end, text = words.start[keep], words.end[keep], words.text[keep]
    follows = end[:-1][text[1:] == text[:-1]]
    inside = np.zeros(len(words.data) + 1, np.int32)
    inside[start] += 1
    inside[end] -= 1
    take = np.cumsum(inside)[:-1] > 0
    data = words.data.copy()
    data[follows] = 0x20
    take[follows] = True
    size = np.bincount(text, end - start, len(words.first) - 1) + np.bincount(text[1:][text[1:] == text[:-1]], minlength=len(words.first) - 1)
    offsets = np.concatenate([[0], np.cumsum(size)]).astype(np.int32)
    return pa.StringArray.from_buffers(len(size), pa.py_buffer(offsets), pa.py_buffer(data[take]))


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document repeats elsewhere, and the digest of what is left."""
    cleaned = remove_repeated_passages(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
