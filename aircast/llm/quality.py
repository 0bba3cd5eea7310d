"""A quality score for documents: boosted trees over statistics of the text."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aircast.llm.steps import map_slices, store
from aircast.llm.wordscan import join_hashes, scan_words, text_buffers

#: Labelled documents that training uses at most, chosen by a hash of their id.
TRAINING_ROWS = 20_000
#: Score from which a document counts as good.
LEAST_SCORE = 0.7

STATISTICS = (
    "log_words", "word_bytes", "word_bytes_spread", "capitals", "digits", "symbols", "marks", "pipes",
    "non_ascii", "line_words", "distinct_words", "repeats_previous", "top_half_words", "empty",
)


def _among(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), np.frombuffer(characters.encode(), np.uint8))


_CAPITALS, _DIGITS = _among("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), _among("0123456789")
_SYMBOLS, _MARKS, _PIPES, _LINES = _among("#*$%&<>@^~{}[]\\=_"), _among("!?"), _among("|"), _among("\n")


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of STATISTICS per text; a null or empty text has zeros and ``empty`` set."""
    data, offsets = text_buffers(texts)
    words = scan_words(texts)
    n_texts, text = len(texts), words.text
    n_words, n_bytes = np.diff(words.first), np.diff(offsets)

    def per_text(flags: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[offsets])

    size = (words.end - words.start).astype(float)
    some_words, some_bytes = np.maximum(n_words, 1), np.maximum(n_bytes, 1)
    mean = np.bincount(text, size, n_texts) / some_words
    spread = np.sqrt(np.maximum(np.bincount(text, size * size, n_texts) / some_words - mean**2, 0))
    own = join_hashes(text.astype(np.uint64), words.hash)
    _, at, times = np.unique(own, return_index=True, return_counts=True)
    distinct = np.bincount(text[at], minlength=n_texts)
    frequent = np.bincount(text[at], np.where(times >= 5, times, 0), n_texts)
    again = np.zeros(len(text))
    again[1:] = (words.hash[1:] == words.hash[:-1]) & (text[1:] == text[:-1])
    columns = [
        np.log1p(n_words), mean, spread,
        *(per_text(table[data]) / some_bytes for table in (_CAPITALS, _DIGITS, _SYMBOLS, _MARKS, _PIPES)),
        per_text(data >= 128) / some_bytes,
        n_words / (per_text(_LINES[data]) + 1),
        distinct / some_words, np.bincount(text, again, n_texts) / some_words, frequent / some_words,
        n_words == 0,
    ]
    return np.column_stack(columns).astype(np.float32)


@dataclass
class Trees:
    """Complete binary trees of one depth, level by level, as arrays over all trees."""

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    base: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The probability of label 1; every row goes down all trees at once."""
        tree = np.arange(len(self.feature))
        node = np.zeros((len(rows), len(tree)), np.int64)
        at = np.arange(len(rows))[:, None]
        for _ in range(int(np.log2(self.value.shape[1]))):
            node = 2 * node + 1 + (rows[at, self.feature[tree, node]] > self.threshold[tree, node])
        total = self.base + self.value[tree, node - self.feature.shape[1]].sum(1)
        return 1 / (1 + np.exp(-total))


def fit_trees(rows: np.ndarray, labels: np.ndarray, trees: int = 60, depth: int = 4, bins: int = 64, rate: float = 0.15, ridge: float = 2.0) -> Trees:
    """Gradient boosting for a 0/1 label on histograms of binned statistics.

    Without both labels among the rows, every score is the share of label 1
    (0.5 for no rows).
    """
    share = (labels.sum() + 1) / (len(labels) + 2)
    inner, n_features = 2**depth - 1, len(STATISTICS)
    out = Trees(np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf, np.float32), np.zeros((trees, inner + 1)), float(np.log(share / (1 - share))))
    if len(np.unique(labels)) < 2:
        return out
    cuts = np.quantile(rows, np.linspace(0, 1, bins + 1)[1:-1], axis=0, method="lower").astype(np.float32)
    binned = np.column_stack([np.searchsorted(cuts[:, f], rows[:, f], side="left") for f in range(n_features)])
    total = np.full(len(rows), out.base)
    for t in range(trees):
        chance = 1 / (1 + np.exp(-total))
        slope, bend = labels - chance, chance * (1 - chance)
        node = np.zeros(len(rows), np.int64)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            best, split = np.full(width, 1e-9), np.full((width, 2), -1)
            for f in range(n_features):
                cell = (node - first) * bins + binned[:, f]
                g = np.bincount(cell, slope, width * bins).reshape(width, bins).cumsum(1)
                h = np.bincount(cell, bend, width * bins).reshape(width, bins).cumsum(1)
                left, right = g[:, :-1] ** 2 / (h[:, :-1] + ridge), (g[:, -1:] - g[:, :-1]) ** 2 / (h[:, -1:] - h[:, :-1] + ridge)
                gain = left + right - g[:, -1:] ** 2 / (h[:, -1:] + ridge)
                cut = gain.argmax(1)
                better = gain[np.arange(width), cut] > best
                best[better] = gain[np.arange(width), cut][better]
                split[better] = np.column_stack([np.full(width, f), cut])[better]
            divided = split[:, 0] >= 0
            out.feature[t, first : first + width] = np.maximum(split[:, 0], 0)
            out.threshold[t, first : first + width][divided] = cuts[split[divided, 1], split[divided, 0]]
            node = 2 * node + 1 + (rows[np.arange(len(rows)), out.feature[t, node]] > out.threshold[t, node])
        leaf = node - inner
        out.value[t] = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, bend, inner + 1) + ridge)
        total += out.value[t, leaf]
    return out


def document_statistics(docs: DataFrame) -> DataFrame:
    """doc_id and its text's STATISTICS, as one array per row."""

    def measure(batch: pa.RecordBatch) -> dict:
        rows = text_statistics(batch["text"])
        return {"doc_id": batch["doc_id"], "statistics": pa.FixedSizeListArray.from_arrays(pa.array(rows.ravel()), rows.shape[1]).cast(pa.list_(pa.float32()))}

    return map_slices(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), measure, "doc_id long, statistics array<float>")


def train(statistics: DataFrame, labels: DataFrame, most_rows: int = TRAINING_ROWS) -> Trees:
    """Fit the trees on labelled documents: (doc_id, quality), one label per document.

    At most ``most_rows`` are used, those with the lowest hash of their id,
    so the driver's share of the work has a fixed size.  Null labels and
    documents with both labels are left out.
    """
    known = labels.where("quality IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("label"), F.max("quality").alias("other"))
    rows = statistics.join(known.where("label = other"), "doc_id").select("doc_id", "statistics", "label")
    chosen = rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows).toPandas()
    values = np.array(chosen["statistics"].tolist(), np.float32).reshape(len(chosen), len(STATISTICS))
    return fit_trees(values, chosen["label"].to_numpy(float))


def score_quality(docs: DataFrame, labels: DataFrame, most_rows: int = TRAINING_ROWS) -> DataFrame:
    """doc_id and score, the chance that a document's quality label is 1.

    The statistics are computed once per text and serve training and scoring.
    Null and empty texts get a score like any other; repeated rows stay.
    """
    statistics = store(document_statistics(docs), "statistics")
    trees = train(statistics, labels, most_rows)

    def score(batches):
        for batch in batches:
            rows = batch["statistics"].flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, len(STATISTICS))
            parts = [trees.score(part) for part in np.array_split(rows, len(rows) // 4096 + 1)]
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "score": np.concatenate(parts)})

    return statistics.mapInArrow(score, "doc_id long, score double")


def held_out():
    """Whether a document's label is kept for testing: one id in four, by checksum."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score and verdict of every document, learned from three quarters of the labels."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out())
    scored = score_quality(spark.read.parquet(f"{sf_dir}/documents.parquet"), labels)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= LEAST_SCORE).cast("int").alias("predicted"))
