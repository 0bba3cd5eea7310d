"""Exact token counts of whole texts and of every prefix that ends with a word."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aircast.llm.steps import map_slices
from aircast.llm.wordscan import scan_words, text_buffers

#: Words whose counts a Python worker remembers before it starts afresh.
KNOWN_WORDS = 2_000_000

_tokenizers: dict[int, object] = {}
_known: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _word_counts(definition: str, hashes: np.ndarray, words) -> np.ndarray:
    """Tokens of each distinct word, encoding only words not met before in this worker."""
    from tokenizers import Tokenizer

    key = hash(definition)
    if key not in _tokenizers:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        _tokenizers[key] = Tokenizer.from_str(definition)
    known, counts = _known.get(key, (np.empty(0, np.uint64), np.empty(0, np.int32)))
    at = np.minimum(np.searchsorted(known, hashes), max(len(known) - 1, 0))
    new = known[at] != hashes if len(known) else np.ones(len(hashes), bool)
    out = np.zeros(len(hashes), np.int32)
    out[~new] = counts[at[~new]] if len(known) else 0
    if new.any():
        encoded = _tokenizers[key].encode_batch_fast(words(np.flatnonzero(new)), add_special_tokens=False)
        out[new] = np.fromiter(map(len, encoded), np.int32, len(encoded))
        if len(known) > KNOWN_WORDS:
            known, counts = known[:0], counts[:0]
        known, counts = np.concatenate([known, hashes[new]]), np.concatenate([counts, out[new]])
        order = np.argsort(known)
        _known[key] = known[order], counts[order]
    return out


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 2048, prefixes: bool = False) -> DataFrame:
    """Token counts per document: doc_id, n_bytes, n_tokens, over_limit, fit_words, fit_bytes.

    For tokenizers whose tokens never span a space, tab or line break (their
    pre-tokenizer cuts there), the count of a prefix is the count of the
    prefix one word shorter plus that of its last word.  One pass of this
    recurrence gives the count at every word end, so truncation and budget
    questions need no further encoding: ``fit_words`` and ``fit_bytes`` tell
    how much of the text ``limit`` tokens hold, and ``prefixes`` adds the
    counts themselves (``prefix_tokens``, with ``prefix_bytes`` for the word
    ends).  Null and empty texts have 0 bytes and tokens; repeated rows are
    kept; only doc_id and text are read.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())

    def count(batch: pa.RecordBatch) -> dict:
        _, offsets = text_buffers(batch["text"])
        words = scan_words(batch["text"])
        distinct, at, inverse = np.unique(words.hash, return_index=True, return_inverse=True)
        raw = words.data.tobytes()

        def spelled(rows: np.ndarray) -> list[str]:
            spans = zip(words.start[at[rows]].tolist(), words.end[at[rows]].tolist())
            return [raw[a:b].decode("utf-8") for a, b in spans]

        per_word = _word_counts(definition.value, distinct, spelled)[inverse] if len(distinct) else np.empty(0, np.int32)
        total = np.concatenate([[0], np.cumsum(per_word, dtype=np.int64)])
        before = total[words.first[:-1]]
        fit = np.searchsorted(total, before + limit, side="right") - 1
        fit = np.minimum(fit, words.first[1:])
        ends = np.concatenate([[0], words.end])
        out = {
            "doc_id": batch["doc_id"],
            "n_bytes": np.diff(offsets),
            "n_tokens": total[words.first[1:]] - before,
            "fit_words": fit - words.first[:-1],
            "fit_bytes": np.where(fit > words.first[:-1], ends[fit] - offsets[:-1], 0),
        }
        if prefixes:
            lists = pa.array(words.first, pa.int32())
            out["prefix_tokens"] = pa.ListArray.from_arrays(lists, total[1:] - np.repeat(before, np.diff(words.first)))
            out["prefix_bytes"] = pa.ListArray.from_arrays(lists, words.end - np.repeat(offsets[:-1], np.diff(words.first)))
        return {k: v if isinstance(v, pa.Array) else pa.array(v, pa.int64()) for k, v in out.items()}

    schema = "doc_id long, n_bytes long, n_tokens long, fit_words long, fit_bytes long"
    schema += ", prefix_tokens array<long>, prefix_bytes array<long>" if prefixes else ""
    counted = map_slices(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), count, schema)
    first = ["doc_id", "n_bytes", "n_tokens"]
    return counted.select(*first, (F.col("n_tokens") > limit).alias("over_limit"), *[c for c in counted.columns if c not in first])


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens of every document, and how much of it a context of 2,048 tokens holds."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
