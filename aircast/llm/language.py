"""Scoring documents by how usual their wording is in all other documents."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aircast.llm.steps import store
from aircast.llm.wordscan import join_hashes, scan_words
from aircast.session import ship_package

#: Factor for each word of context given up.
BACKOFF = 0.4
#: N-grams are told apart by 56 bits, which packs them in an eighth less.  With 10^13 different ones, one in 7,000 shares its hash.
HASH_BITS = np.uint64(2**64 - 2**8)
#: Texts are dealt into slices of about this many bytes.  A larger slice lists fewer n-grams a MB and takes more memory.
SLICE_BYTES = 6 << 20
#: The count table has one share, a range of hashes that one task counts, for so many bytes of text.
SHARE_BYTES = 8 << 20


def _pack(values: np.ndarray) -> bytes:
    """64-bit values compressed with their first bytes together, then their second ones, as high bytes are much alike."""
    return pa.compress(values.astype(np.uint64).view(np.uint8).reshape(-1, 8).T.tobytes(), "zstd", asbytes=True)


def _unpack(packed: pa.ChunkedArray) -> list[np.ndarray]:
    plain = (pa.input_stream(x.as_buffer(), compression="zstd").read() for x in packed)
    return [np.frombuffer(x, np.uint8).reshape(8, -1).T.copy().view(np.uint64).ravel() for x in plain]


def _ngrams(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]:
    """Distinct runs of one, two and three words of some texts by hash, and how often each occurs.

    Then follow each word's text and, for runs of each length, the place among
    the distinct ones of the run that ends at the word (-1 where the text has
    begun too late).
    """
    words = scan_words(texts.combine_chunks())
    text, runs, ends = words.text, [words.hash], [np.arange(len(words.hash))]
    for back in (1, 2):
        ends.append(np.flatnonzero(text[back:] == text[:-back]) + back)
        hashes = words.hash[ends[-1] - back]
        for k in range(back - 1, -1, -1):
            hashes = join_hashes(hashes, words.hash[ends[-1] - k])
        runs.append(hashes)
    ngrams, found, times = np.unique(np.concatenate(runs) & HASH_BITS, return_inverse=True, return_counts=True)
    places = [np.full(len(text), -1) for _ in runs]
    for place, end, own in zip(places, ends, np.split(found, np.cumsum([len(r) for r in runs[:-1]]))):
        place[end] = own
    return ngrams, times, text, places


def _elsewhere(counts: np.ndarray, text: np.ndarray, place: np.ndarray) -> np.ndarray:
    """How often the run that ends at each word occurs in other texts; 0 where there is no run."""
    at = np.flatnonzero(place >= 0)
    _, which, own = np.unique(text[at] * len(counts) + place[at], return_inverse=True, return_counts=True)
    out = np.zeros(len(place))
    out[at] = counts[place[at]] - own[which]
    return out


def score_language(docs: DataFrame, backoff: float = BACKOFF) -> DataFrame:
    """doc_id, n_words, log_score and mean_log_score (natural logarithms) under the counts of all other texts.

    A word scores count(three words up to it) / count(the two before it) if
    another text has the three.  Otherwise it scores ``backoff`` times the same
    for two words, and failing that ``backoff`` squared times its count by the
    number of all words.  A text's first two words have less context to give
    up, and so fewer factors.  Words that no other text has count as occurring
    once.

    The text itself is left out of the counts: with it every run of words
    would be known, and the rarest would score highest.

    Texts are dealt into slices of a few MB.  Each slice lists its distinct
    n-grams once, however many of its texts have them, and sends them to the
    shares of a count table partitioned by hash.  Joined there with the counts
    of the whole corpus, they return to their slice, which sums up its
    documents.  An n-gram in every text thus makes one entry per slice.

    Null and blank texts have no words, a log_score of 0 and no mean.  Rows
    with the same doc_id are scored together, as one document; so are those without doc_id.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_slices, n_shares = size // SLICE_BYTES + 1, size // SHARE_BYTES + 1

    def list_ngrams(part: pa.Table) -> pa.Table:
        ngrams, times, *_ = _ngrams(part["text"])
        share = (ngrams >> np.uint64(32)) * np.uint64(n_shares) >> np.uint64(32)
        shares, first = np.unique(share, return_index=True)
        packed = {"ngrams": [_pack(np.diff(x, prepend=np.uint64(0))) for x in np.split(ngrams, first[1:])], "times": [_pack(x) for x in np.split(times, first[1:])]}
        columns = {"share": shares.astype(np.int64), "slice": pa.repeat(part["slice"][0], len(shares))}
        return pa.table(columns | {k: pa.array(v, pa.binary()) for k, v in packed.items()})

    def count(part: pa.Table) -> pa.Table:
        ngrams = [np.cumsum(x, dtype=np.uint64) for x in _unpack(part["ngrams"])]
        ends = np.cumsum([len(x) for x in ngrams])
        _, place = np.unique(np.concatenate(ngrams), return_inverse=True)
        counts = np.bincount(place, np.concatenate(_unpack(part["times"])))[place]
        return pa.table({"slice": part["slice"], "share": part["share"], "counts": pa.array([_pack(x) for x in np.split(counts, ends[:-1])], pa.binary())})

    def score(part: pa.Table, counted: pa.Table) -> pa.Table:
        _, _, text, places = _ngrams(part["text"])
        counts = np.concatenate(_unpack(counted.sort_by("share")["counts"])).astype(np.int64)
        one, two, three = (_elsewhere(counts, text, place) for place in places)
        context = (places[1] >= 0).astype(int) + (places[2] >= 0)
        used = np.select([three > 0, two > 0], [2, 1], 0)
        share = np.select([used == 2, used == 1], [three / np.maximum(np.roll(two, 1), 1), two / np.maximum(np.roll(one, 1), 1)], np.maximum(one, 1))
        gain = np.log(share) + (context - used) * math.log(backoff)
        total = lambda weights=None: np.bincount(text, weights, part.num_rows)
        return pa.table({"doc_id": part["doc_id"], "n_words": total(), "n_alone": total(used == 0).astype(np.int64), "gain": total(gain)})

    filled = docs.where(F.col("text").rlike(r"[^\x20\x09-\x0D]")).withColumn("slice", F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_slices)))
    listed = filled.groupBy("slice").applyInArrow(list_ngrams, "share long, slice long, ngrams binary, times binary")
    counted = listed.groupBy("share").applyInArrow(count, "slice long, share long, counts binary")
    scored = filled.groupBy("slice").cogroup(counted.groupBy("slice")).applyInArrow(score, "doc_id long, n_words long, n_alone long, gain double")
    blank = docs.select("doc_id", *[F.lit(0).cast(t).alias(c) for c, t in (("n_words", "long"), ("n_alone", "long"), ("gain", "double"))])
    sums = store(scored.union(blank).groupBy("doc_id").agg(*[F.sum(c).alias(c) for c in ("n_words", "n_alone", "gain")]), "word-scores")

    total = sums.agg(F.sum("n_words")).first()[0] or 1
    log_score = F.col("gain") - F.col("n_alone") * math.log(total)
    return sums.select("doc_id", "n_words", log_score.alias("log_score"), F.when(F.col("n_words") > 0, log_score / F.col("n_words")).alias("mean_log_score"))


def document_language_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How usual every document's wording is in the rest of the corpus."""
    return score_language(spark.read.parquet(f"{sf_dir}/documents.parquet"))
