"""Groups of documents that are copies or near copies of each other."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aircast.llm.components import components
from aircast.llm.steps import let, map_slices, store
from aircast.llm.wordscan import join_hashes, mix, scan_words, sequence_hashes, sequence_starts

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Signature coordinates: a pair at the threshold shares none of 24 bands of 5 in 7 of 100,000 cases.
BANDS, BAND_ROWS = 24, 5
COORDINATES = BANDS * BAND_ROWS
#: Share of equal coordinates below which a pair isn't verified: 4 standard deviations under the threshold.
LEAST_EQUAL = 0.65


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text: hash, text and how often it has them.

    A text of one to four words is one shingle; one without words has none.
    """
    words = scan_words(texts)
    starts = sequence_starts(words, SHINGLE_WORDS)
    hashes, text = sequence_hashes(words.hash, SHINGLE_WORDS)[starts], words.text[starts]
    for row in np.flatnonzero((np.diff(words.first) > 0) & (np.diff(words.first) < SHINGLE_WORDS)):
        own = words.hash[words.first[row] : words.first[row + 1]]
        hashes, text = np.append(hashes, sequence_hashes(own, len(own))), np.append(text, row)
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.flatnonzero(np.concatenate([[True], (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])])) if len(hashes) else order
    return hashes[new], text[new], np.diff(np.append(new, len(hashes)))


def _uniform(x: np.ndarray) -> np.ndarray:
    return (x >> np.uint64(11)).astype(float) * 2.0**-53 + 2.0**-54


def signatures(element: np.ndarray, text: np.ndarray, weight: np.ndarray, n_texts: int, coordinates: int = COORDINATES) -> np.ndarray:
    """Weighted min-hashes by darts: one row of ``coordinates`` values per text, zeros without elements.

    An element's region is as wide as its weight and endless in time.  Darts
    hit each unit of width at random moments and places fixed by the
    element's hash, and each belongs to one coordinate, which keeps the
    earliest.  Two texts keep the same dart with the probability of their
    weighted Jaccard similarity.  The heavier a text, the sooner all its
    coordinates are hit, so only few darts need to be thrown per text.
    """
    out = np.zeros((n_texts, coordinates), np.uint64)
    total = np.bincount(text, weight, n_texts)
    until = (coordinates * np.log(coordinates) + 2 * coordinates) / np.maximum(total, 1e-9)
    units = np.ceil(weight).astype(np.int64)
    owner = np.repeat(np.arange(len(element)), units)
    unit = np.arange(len(owner)) - np.repeat(np.cumsum(units) - units, units)
    seed, room, text = join_hashes(element[owner], unit.astype(np.uint64)), weight[owner] - unit, text[owner]
    while len(seed):
        live, time, dart = np.arange(len(seed)), np.zeros(len(seed)), seed
        hits = []
        while len(live):
            dart = mix(dart + np.uint64(0x9E3779B97F4A7C15))
            time = time - np.log(_uniform(dart))
            soon = time <= until[text[live]]
            live, time, dart = live[soon], time[soon], dart[soon]
            place = mix(dart ^ np.uint64(0xA5A5A5A5A5A5A5A5))
            within = _uniform(mix(place)) < room[live]
            hits.append((text[live][within] * coordinates + (place[within] % np.uint64(coordinates)).astype(np.int64), time[within], dart[within]))
        where, time, dart = (np.concatenate(x) for x in zip(*hits))
        latest_first = np.argsort(-time, kind="stable")
        out.reshape(-1)[where[latest_first]] = dart[latest_first]
        # Texts with a coordinate that no dart hit wait twice as long.
        short = (out == 0).any(1)[text]
        until = until * 2
        seed, room, text = seed[short], room[short], text[short]
    return out


def _texts(docs: DataFrame) -> DataFrame:
    """doc_id, id and text of documents with words; ``id`` is a hash of the text, so equal texts share it."""
    named = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id IS NOT NULL")
    return named.where(F.col("text").rlike(r"[^\x20\x09-\x0D]")).select("doc_id", F.xxhash64("text").alias("id"), "text")


def _signed(docs: DataFrame, weighted: bool) -> DataFrame:
    """doc_id, id, bands and a byte of each coordinate, eight to a number."""

    def sign(batch: pa.RecordBatch) -> dict:
        element, text, times = shingles(batch["text"])
        rows = signatures(element, text, times.astype(float) if weighted else np.ones(len(element)), batch.num_rows)
        band = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(rows), BANDS)).copy()
        for k in range(BAND_ROWS):
            band = join_hashes(band, rows[:, k::BAND_ROWS])
        lists = lambda x, n: pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * n, pa.int32()), pa.array(x.ravel()))
        sketch = np.ascontiguousarray((rows >> np.uint64(32)).astype(np.uint8)).view(np.int64)
        return {"doc_id": batch["doc_id"], "id": batch["id"], "bands": lists(band.view(np.int64), BANDS), "sketch": lists(sketch, COORDINATES // 8)}

    return map_slices(_texts(docs), sign, "doc_id long, id long, bands array<long>, sketch array<long>")


def _equal_share(a: Column, b: Column) -> Column:
    """Share of coordinates whose bytes are equal.

    Each byte that differs is folded into its lowest bit, so that counting
    bits counts bytes.  Plain arithmetic runs in compiled code, a hundred
    times faster than functions on arrays.
    """
    differ = F.lit(0)
    for k in range(COORDINATES // 8):
        x = a[k].bitwiseXOR(b[k])
        for shift, mask in ((4, 0x0F0F0F0F0F0F0F0F), (2, 0x0303030303030303), (1, 0x0101010101010101)):
            x = x.bitwiseOR(F.shiftrightunsigned(x, shift)).bitwiseAND(F.lit(mask))
        differ = differ + F.bit_count(x)
    return 1 - differ / COORDINATES


def _first_band(a: Column, b: Column) -> Column:
    """The first band that two texts share."""
    return F.coalesce(*[F.when(a[k] == b[k], a[k]) for k in range(BANDS)])


def _shingle_sets(docs: DataFrame, firsts: DataFrame, ids: DataFrame) -> DataFrame:
    """id and shingles of the texts in ``ids``, stored; each is read from its first document."""

    def sets(batch: pa.RecordBatch) -> dict:
        element, text, _ = shingles(batch["text"])
        at = pa.array(np.searchsorted(text, np.arange(batch.num_rows + 1)), pa.int32())
        return {"id": batch["id"], "shingles": pa.ListArray.from_arrays(at, pa.array(element.view(np.int64)))}

    # The list grows with the corpus, so it is merged with the texts at every size rather than sent to all tasks while small.
    needed = firsts.join(ids.distinct(), "id", "left_semi").hint("merge")
    texts = _texts(docs).join(needed, ["doc_id", "id"], "left_semi")
    return store(map_slices(texts, sets, "id long, shingles array<long>"), "shingles").dropDuplicates(["id"])


def _similar(a: Column, b: Column, similarity: float) -> Column:
    """Whether two sets of shingles have at least this Jaccard similarity; sets of very unlike sizes aren't compared."""
    common = F.size(F.array_intersect(a, b))
    close = F.least(F.size(a), F.size(b)) >= similarity * F.greatest(F.size(a), F.size(b))
    return close & let(common, lambda n: n >= similarity * (F.size(a) + F.size(b) - n))


def _verified(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) whose texts' shingles have at least this Jaccard similarity."""
    both = pairs.join(sets.toDF("a", "of_a"), "a").join(sets.toDF("b", "of_b"), "b")
    return both.where(_similar(F.col("of_a"), F.col("of_b"), similarity)).select("a", "b")


def text_groups(docs: DataFrame, similarity: float = SIMILARITY, weighted: bool = False) -> DataFrame:
    """One row per different text with words: id (its hash), doc_id (the lowest that has it) and component.

    Equal texts stand as one.  First every text is compared with one text per
    band it shares, which joins most groups, however large.  Then texts of
    one band that are still in different groups are compared as well, so no
    link is lost, yet pairs inside a group are never listed.
    """
    signed = store(_signed(docs, weighted), "signatures")
    texts = store(signed.groupBy("id").agg(F.min("doc_id").alias("doc_id")), "texts")
    unique = store(signed.join(texts, ["doc_id", "id"], "left_semi").dropDuplicates(["id"]).drop("doc_id"), "unique")
    rows = unique.select("id", F.explode("bands").alias("band"))
    first = F.min(F.struct(F.xxhash64("id", "band").alias("order"), F.col("id")))
    shared = store(rows.groupBy("band").agg(F.count("*").alias("n"), first["id"].alias("hub")).where("n > 1").select("band", "hub"), "bands")
    members = store(rows.join(shared, "band"), "members")

    sketches = unique.select("id", "sketch")
    near = members.where("id <> hub").select(F.greatest("id", "hub").alias("a"), F.least("id", "hub").alias("b")).distinct()
    near = near.join(sketches.toDF("a", "sketch_a"), "a").join(sketches.toDF("b", "sketch_b"), "b").where(_equal_share(F.col("sketch_a"), F.col("sketch_b")) >= LEAST_EQUAL)
    near = store(near.select("a", "b"), "pairs")
    links = store(_verified(near, _shingle_sets(docs, texts, near.select(F.explode(F.array("a", "b")).alias("id"))), similarity), "links")
    grouped = store(components(links), "components")

    placed = members.join(grouped, "id", "left").select("band", "id", F.coalesce("component", "id").alias("group"))
    counts = placed.groupBy("band", "group").agg(F.count("*").alias("n"))
    main = counts.groupBy("band").agg(F.max(F.struct("n", "group"))["group"].alias("main"), F.count("*").alias("groups")).where("groups > 1")
    open_ = store(placed.join(main.select("band", "main"), "band"), "open")
    open_ = open_.join(unique, "id").join(_shingle_sets(docs, texts, open_.select("id")), "id")
    a, b = open_.where("group <> main").alias("a"), open_.alias("b")
    once = (F.col("b.group") == F.col("b.main")) | (F.col("a.id") < F.col("b.id"))
    apart = (F.col("a.band") == F.col("b.band")) & (F.col("a.group") != F.col("b.group")) & once
    likely = (_equal_share(F.col("a.sketch"), F.col("b.sketch")) >= LEAST_EQUAL) & (_first_band(F.col("a.bands"), F.col("b.bands")) == F.col("a.band"))
    # Verified inside the join: a large family of texts just below the threshold has many such pairs and few links.
    more = a.join(b, apart & likely & _similar(F.col("a.shingles"), F.col("b.shingles"), similarity)).select("a.id", "b.id")
    final = store(components(links.union(more)), "components")
    return texts.join(final, "id", "left").select("id", "doc_id", F.coalesce("component", "id").alias("component"))


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY, weighted: bool = False) -> DataFrame:
    """One row per document: doc_id and group, the lowest doc_id it is linked to over any number of steps.

    Two documents are linked when their texts are equal or their sets of
    five-word shingles have at least this Jaccard similarity.  ``weighted``
    finds candidates by how often each shingle occurs.  Candidates share a
    band of their signatures and are verified on their texts.

    Null and blank texts are groups of their own, and so are documents
    without doc_id.  Rows that repeat a doc_id give one row each, with the
    group of their own text.
    """
    texts = text_groups(docs, similarity, weighted)
    names = texts.groupBy("component").agg(F.min("doc_id").alias("group"))
    groups = store(texts.join(names, "component").select("id", "group"), "groups")
    rows = docs.select(F.col("doc_id").cast("long"), F.when(F.col("doc_id").isNotNull(), F.xxhash64(F.col("text").cast("string"))).alias("id"))
    return rows.join(groups, "id", "left").select("doc_id", F.coalesce("group", "doc_id").alias("group"))


def keep_first_of_groups(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The rows of ``docs`` without near copies: of each group one row with its lowest doc_id stays.

    Rows without doc_id, and null and blank texts, all stay.
    """
    texts = text_groups(docs, similarity)
    firsts = store(texts.groupBy("component").agg(F.min(F.struct("doc_id", "id")).alias("first")).select("first.*", F.lit(True).alias("leads")), "first-texts")
    text = F.col("text").cast("string")
    known = F.col("doc_id").isNotNull() & F.coalesce(text.rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text).alias("id"), known.alias("known"))
    numbered = rows.join(firsts, ["doc_id", "id"], "left").withColumn("copy", F.row_number().over(Window.partitionBy("doc_id", "id").orderBy("known")))
    return numbered.where("NOT known OR (leads AND copy = 1)").select("row.*")


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of copies and near copies that each document belongs to."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
