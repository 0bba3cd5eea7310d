"""Finding benchmark items inside documents, also when some of their words were changed."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aircast.llm.edits import best_match
from aircast.llm.steps import map_slices
from aircast.llm.wordscan import Words, join_hashes, mix, scan_words, sequence_hashes

#: Words that stay together somewhere in any copy within the allowed edits.
SEED_WORDS = 4
#: Independent embeddings, and coordinates compared in each: copies at the limit agree in one of them in over 99 of 100 cases.
REPETITIONS, SAMPLED = 32, 2
#: Characters of items compared in one pass over the documents; more items take more passes.
PASS_CHARS = 8 << 20


def allowed_edits(n_words: np.ndarray | int) -> np.ndarray | int:
    """Word edits up to which a passage counts as a copy: about a fifth of the item.

    One more edit would allow copies in which no SEED_WORDS words are together.
    """
    return np.maximum(n_words // SEED_WORDS - 1, 0)


def embed(hashes: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Samples of randomly walked copies of each sequence: a key per sequence and repetition.

    A walk writes the word it stands on and then steps on or stays, by a coin
    that depends on the word, the step and the repetition; it takes three
    steps per word.  After an edit two walks soon fall in step again, so few
    edits leave most written words equal, place by place, and some of the
    sampled places agree.
    """
    steps = 3 * int(size.max(initial=0))
    lane = np.arange(1, REPETITIONS + 1, dtype=np.uint64)
    at = np.zeros((len(start), REPETITIONS), np.int64)
    written = np.zeros((steps, len(start), REPETITIONS), np.uint64)
    for step in range(steps):
        inside = at < size[:, None]
        word = np.where(inside, hashes[np.minimum(start[:, None] + at, len(hashes) - 1)], np.uint64(0))
        written[step] = word
        at += (mix(word + lane * np.uint64(1_000_003) + np.uint64(step)) >> np.uint64(63)).astype(np.int64)
    key = np.broadcast_to(lane, at.shape) + (size.astype(np.uint64) << np.uint64(32))[:, None]
    for k in range(SAMPLED):
        share = (mix(lane * np.uint64(7919) + np.uint64(k)) >> np.uint64(11)).astype(float) * 2.0**-53
        place = (share[None, :] * 3 * size[:, None] * 0.8).astype(np.int64)
        key = join_hashes(key, written[place, np.arange(len(start))[:, None], np.arange(REPETITIONS)])
    return key


@dataclass
class Items:
    """Benchmark items with their seeds and embeddings, sorted for lookup."""

    ids: np.ndarray
    words: list[np.ndarray]
    seeds: np.ndarray
    seed_item: np.ndarray
    seed_place: np.ndarray
    keys: np.ndarray
    key_item: np.ndarray


def prepare(ids: list[int], texts: list[str]) -> Items:
    words = scan_words(pa.array(texts, pa.string()))
    own = [words.hash[a:b] for a, b in zip(words.first, words.first[1:])]
    size = np.diff(words.first)
    seeds, item, place = [], [], []
    for i, hashes in enumerate(own):
        found = sequence_hashes(hashes, min(SEED_WORDS, len(hashes)))
        seeds.append(found)
        item.append(np.full(len(found), i))
        place.append(np.arange(len(found)))
    seeds, item, place = np.concatenate(seeds), np.concatenate(item), np.concatenate(place)
    order = np.argsort(seeds, kind="stable")
    keys = np.concatenate([embed(words.hash, words.first[i : i + 1], size[i : i + 1])[0] for i in range(len(own))])
    by_key = np.argsort(keys, kind="stable")
    return Items(np.array(ids), own, seeds[order], item[order], place[order], keys[by_key], by_key // REPETITIONS)


def _matches(sorted_: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All (index in wanted, index in sorted_) of equal values."""
    low, high = np.searchsorted(sorted_, wanted, "left"), np.searchsorted(sorted_, wanted, "right")
    times = high - low
    left = np.repeat(np.arange(len(wanted)), times)
    return left, np.arange(len(left)) - np.repeat(np.cumsum(times) - times, times) + low[left]


def find_copies(words: Words, items: Items) -> list[tuple[int, int, int, int]]:
    """(text, item, edits, end word) of the best copy of each item in each text."""
    text, windows = words.text, []
    sizes = np.array([len(x) for x in items.words])
    for length in {min(SEED_WORDS, n) for n in sizes.tolist()}:
        hashes = sequence_hashes(words.hash, length)
        at = np.flatnonzero(np.isin(hashes, items.seeds))
        at = at[text[at] == text[at + length - 1]]
        hit, seed = _matches(items.seeds, hashes[at])
        start = np.maximum(at[hit] - items.seed_place[seed], words.first[text[at[hit]]])
        windows.append(np.column_stack([start, sizes[items.seed_item[seed]], text[at[hit]]]))
    windows = np.unique(np.concatenate(windows), axis=0)
    pairs = set()
    for part in np.array_split(windows, len(windows) // 500 + 1):
        stop = np.minimum(part[:, 0] + part[:, 1], words.first[part[:, 2] + 1])
        # The key has the item's length, also where the text ends sooner.
        keys = embed(np.append(words.hash, np.uint64(0)), part[:, 0], part[:, 1]) if (stop == part.sum(1) - part[:, 2]).all() else _cut(words, part, stop)
        window, key = _matches(items.keys, keys.ravel())
        window = window // REPETITIONS
        pairs.update(zip(part[window, 2].tolist(), items.key_item[key].tolist(), part[window, 0].tolist()))
    best: dict[tuple[int, int], tuple[int, int]] = {}
    for row, item, start in sorted(pairs):
        n = len(items.words[item])
        most = int(allowed_edits(n))
        low, high = max(start - most, words.first[row]), min(start + n + most, words.first[row + 1])
        edits, end = best_match(items.words[item], words.hash[low:high])
        if edits <= most:
            best[row, item] = min(best.get((row, item), (edits, low + end - words.first[row])), (edits, low + end - words.first[row]))
    return [(row, item, *found) for (row, item), found in best.items()]


def _cut(words: Words, part: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """Embeddings of windows that may reach beyond their text, with nothing in place of other texts' words."""
    rows = np.zeros((len(part), int(part[:, 1].max())), np.uint64)
    for k, (a, b) in enumerate(zip(part[:, 0], stop)):
        rows[k, : b - a] = words.hash[a:b]
    return embed(rows.ravel(), np.arange(len(part)) * rows.shape[1], part[:, 1])


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Copies of benchmark items in documents: doc_id, item_id, edits and end_word.

    A copy is a passage within ``allowed_edits`` inserted, deleted or replaced
    words of the item, whatever its letters' case.  Windows as long as an item
    are taken wherever the text has SEED_WORDS words in a row in common with it, which
    every copy has.  Windows and items that agree in a sampled embedding are
    then compared word by word.  The best copy of each pair is returned;
    documents without any have no row.

    Items are held in memory in passes of bounded size, one pass over the
    documents each.  Null and blank texts, as documents or items, match nothing.
    Rows that repeat a doc_id or an item are compared each by itself.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), F.lower(F.col("text").cast("string")).alias("text")).where("text IS NOT NULL")
    items = benchmark.select(F.col("item_id").cast("long"), F.lower(F.col("text").cast("string")).alias("text")).where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    passes = math.ceil((items.agg(F.sum(F.length("text"))).first()[0] or 0) / PASS_CHARS)
    out = None
    for k in range(passes):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).collect()
        if not rows:
            continue
        held = spark.sparkContext.broadcast(prepare([r.item_id for r in rows], [r.text for r in rows]))

        def search(batch: pa.RecordBatch, held=held) -> dict:
            found = find_copies(scan_words(batch["text"]), held.value)
            row, item, edits, end = (np.array(x, np.int64) for x in (zip(*found) if found else [[]] * 4))
            return {"doc_id": batch["doc_id"].take(pa.array(row)), "item_id": held.value.ids[item].astype(np.int64), "edits": edits, "end_word": end}

        part = map_slices(texts, search, "doc_id long, item_id long, edits long, end_word long")
        out = part if out is None else out.unionByName(part)
    return out if out is not None else spark.createDataFrame([], "doc_id long, item_id long, edits long, end_word long")


def leaked_benchmark_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item."""
    return find_leaks(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
