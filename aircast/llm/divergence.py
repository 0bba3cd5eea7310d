"""How far the sources of a language differ in the terms they use: source by source, and term by term."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aircast.llm.steps import map_slices, store
from aircast.llm.wordscan import join_hashes, scan_words, text_buffers

#: Documents of its language that must have a term, and terms listed for each source.
LEAST_DOCUMENTS, LISTED = 3, 200
#: Shares of terms are whole numbers of billionths.
SCALE = 1_000_000_000
#: Sources along either side of a cell of the cube, and terms along the third, on average.
BLOCK_SOURCES, BLOCK_TERMS = 32, 8192

#: Letters in lower case and all bytes of other characters; anything else separates terms.
_TERM_BYTES = np.arange(256, dtype=np.uint8)
_TERM_BYTES[:128] = [ord(chr(b).lower()) if chr(b).isalpha() else 0x20 for b in range(128)]


def count_terms(docs: DataFrame) -> DataFrame:
    """lang, source, term, n and docs: how often a source has each term, and in how many documents.

    Terms are runs of letters A to Z in either case and of all characters
    beyond ASCII.  Every source also has one row for the empty term, with n 0.
    """

    def count(batch: pa.RecordBatch) -> dict:
        data, offsets = text_buffers(batch["text"])
        data = _TERM_BYTES[data]
        words = scan_words(pa.LargeStringArray.from_buffers(batch.num_rows, pa.py_buffer(offsets), pa.py_buffer(data)))
        lang, source = (batch[c].dictionary_encode() for c in ("lang", "source"))
        group = lang.indices.to_numpy().astype(np.int64) * len(source.dictionary) + source.indices.to_numpy()
        key = join_hashes(words.hash, group[words.text].astype(np.uint64))
        order = np.argsort(key, kind="stable")
        key, text = key[order], words.text[order]
        first = np.flatnonzero(np.append(True, key[1:] != key[:-1])) if len(key) else order
        another = np.append(True, (key[1:] != key[:-1]) | (text[1:] != text[:-1])) if len(key) else order
        at, raw = order[first], data.tobytes()
        groups, row = np.unique(group, return_index=True)
        rows = pa.array(np.concatenate([words.text[at], row]))
        terms = [raw[a:b] for a, b in zip(words.start[at].tolist(), words.end[at].tolist())] + [b""] * len(groups)
        none = np.zeros(len(groups), np.int64)
        in_docs = np.add.reduceat(another.astype(np.int64), first) if len(first) else first
        return {
            "lang": batch["lang"].take(rows),
            "source": batch["source"].take(rows),
            "term": pa.array(terms, pa.binary()).cast(pa.string()),
            "n": np.concatenate([np.diff(np.append(first, len(key))), none]),
            "docs": np.concatenate([in_docs, none]),
        }

    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")])
    found = map_slices(texts, count, "lang string, source string, term string, n long, docs long")
    return found.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _share(n: str, total: str, terms: str = "terms") -> Column:
    """A term's share in billionths, with one occurrence added to every term; exact for any count."""
    return F.expr(f"1 + (cast({n} + 1 AS decimal(20, 0)) * {SCALE}) div greatest({total} + {terms}, 1)")


def _excess(p: str, q: str) -> Column:
    return F.expr(f"(({p} - {q}) * ({p} - {q})) div {q}")


def _ranked(df: DataFrame, part: str, item: str, most: int | None = None) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), item)
    ranked = df.withColumn("rank", F.row_number().over(order))
    if most:
        ranked = ranked.where(F.col("rank") <= most)
    return ranked.select("lang", "source", F.lit(part).alias("part"), F.col(item).alias("item"), "value", "rank")


def _cell(table: pa.Table) -> pa.Table:
    """For one cell of the cube: each left source against each right one, summed over the cell's terms."""
    source, term = (table[c].combine_chunks().dictionary_encode() for c in ("source", "term"))
    rows, columns, p = source.indices.to_numpy(), term.indices.to_numpy(), table["p"].to_numpy()
    names, real = source.dictionary, np.array([t != "" for t in term.dictionary.to_pylist()])
    absent, block = np.ones(len(names), np.int64), np.zeros(len(names), np.int64)
    absent[rows[~real[columns]]] = p[~real[columns]]
    block[rows] = table["block"].to_numpy()
    shares = np.repeat(absent[:, None], len(real), 1)
    shares[rows, columns] = p
    shares = shares[:, real]
    left, right = (np.flatnonzero(block == table[c][0].as_py()) for c in ("i", "j"))
    out = []
    for a in left:
        others = right[right != a]
        apart = shares[a] - shares[others]
        out.append((np.full(len(others), a), others, (apart * apart // shares[others]).sum(1)))
    a, b, value = (np.concatenate(x) for x in zip(*out)) if out else (left, left, left)
    size = len(a)
    same = {c: pa.repeat(table[c][0], size) for c in ("lang", "terms")}
    return pa.table(same | {"source": names.take(pa.array(a)), "item": names.take(pa.array(b)), "p": absent[a], "q": absent[b], "value": value, "seen": np.full(size, int(real.sum()))})


def compare_sources(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, listed: int = LISTED) -> DataFrame:
    """lang, source, part, item, value and rank: how a source's terms differ from others' and from its language's.

    Each language keeps the terms that ``least_documents`` of its documents
    have.  Divergence adds (p - q)^2 / q, rounded down, over a language's kept
    terms, p and q being their shares in billionths.  Part "pair" has it
    for every two sources of a language; part "term" lists the ``listed``
    terms that a source has most in excess of its language.

    The work on pairs is a cube of cells: a block of sources by a block of
    sources by a block of terms.  A cell gets the slices of its sources'
    shares, and its sums are added along the terms.  Terms that neither of two
    sources has all contribute the same, so they are only counted.

    Null texts, languages and sources count as empty.  Each row is a document,
    also where doc_id repeats.  A language without kept terms has pairs of value 0.
    """
    counts = store(count_terms(docs), "terms")
    vocabulary = counts.where("term <> ''").groupBy("lang", "term").agg(F.sum("n").alias("everywhere"), F.sum("docs").alias("docs")).where(F.col("docs") >= least_documents)
    kept = store(counts.drop("docs").join(vocabulary.drop("docs"), ["lang", "term"]), "kept-terms")

    sources = counts.where("term = ''").join(kept.groupBy("lang", "source").agg(F.sum("n").alias("size")), ["lang", "source"], "left").na.fill(0, ["size"])
    in_lang = kept.groupBy("lang", "term").agg(F.sum("n").alias("n")).groupBy("lang").agg(F.count("*").alias("terms"), F.sum("n").alias("lang_size"))
    langs = counts.where("term = ''").groupBy("lang").agg(F.count("*").alias("sources")).join(in_lang, "lang", "left").na.fill(0, ["terms", "lang_size"])
    blocks = lambda n, most: F.greatest(F.ceil(F.col(n) / most), F.lit(1)).cast("long")
    place = lambda column, n: F.pmod(F.xxhash64(column), F.col(n))
    sized = store(
        sources.select("lang", "source", "size")
        .join(langs.withColumns({"source_blocks": blocks("sources", BLOCK_SOURCES), "term_blocks": blocks("terms", BLOCK_TERMS)}), "lang")
        .withColumns({"block": place("source", "source_blocks"), "absent": _share("0", "size")}),
        "source-sizes",
    )
    shares = kept.join(sized, ["lang", "source"]).withColumns({"p": _share("n", "size"), "q": _share("everywhere", "lang_size")})

    # Every source is in every cell of its blocks, with the share of terms that it lacks.
    filled = sized.select("*", F.lit("").alias("term"), F.col("absent").alias("p"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("term_blocks") - 1)).alias("k"))
    columns = ["lang", "source", "term", "p", "terms", "block", "source_blocks", "k"]
    slices = shares.withColumn("k", place("term", "term_blocks")).select(columns).union(filled.select(columns))
    all_blocks = F.sequence(F.lit(0).cast("long"), F.col("source_blocks") - 1)
    cells = F.array_distinct(F.concat(F.transform(all_blocks, lambda j: F.struct(F.col("block").alias("i"), j.alias("j"))), F.transform(all_blocks, lambda i: F.struct(i.alias("i"), F.col("block").alias("j")))))
    sums = slices.select("lang", "source", "term", "p", "terms", "block", "k", F.inline(cells)).groupBy("lang", "i", "j", "k").applyInArrow(_cell, "lang string, terms long, source string, item string, p long, q long, value long, seen long")
    pairs = sums.groupBy("lang", "source", "item", "terms", "p", "q").agg(F.sum("value").alias("value"), F.sum("seen").alias("seen"))
    pairs = pairs.withColumn("value", F.col("value") + (F.col("terms") - F.col("seen")) * _excess("p", "q"))

    excess = shares.where("n > 0 AND p > q").withColumn("value", _excess("p", "q"))
    return _ranked(pairs, "pair", "item").union(_ranked(excess, "term", "term", listed))


def document_source_divergence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the sources of each language differ from each other, and the terms that set each apart."""
    return compare_sources(spark.read.parquet(f"{sf_dir}/documents.parquet"))
