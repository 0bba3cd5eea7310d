"""Secrets in texts: known forms by pattern, unknown ones by the entropy of sliding windows."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aircast.llm.steps import let

#: Kind, pattern, the group whose length counts, and the least length.
PATTERNS: tuple[tuple[str, str, int, int], ...] = (
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
)

#: Strings long enough to be keys, of the characters that keys have.
CANDIDATE = r"[A-Za-z0-9+/_-]{20,}"
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-"
WINDOW = 20

#: Character class, the pattern of strings in it, and the bits per character above which a window is a secret.
CLASSES: tuple[tuple[str, str, float], ...] = (
    ("hex", r"^(?:[0-9a-f]+|[0-9A-F]+)$", 2.9),
    ("mixed", r"^[A-Za-z0-9+/_-]+$", 3.6),
)

#: Candidates that are no secrets: words and hyphenated words, numbers and dates, UUIDs, paths, keys of public manuals.
ALLOWED: tuple[str, ...] = (
    r"^[A-Za-z/_-]+$",
    r"^[0-9/_-]+$",
    r"^[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
    r"^/?(?:[a-z0-9_-]{1,15}/)+[a-z0-9_-]{0,15}$",
    r"EXAMPLE",
)

#: Matches located together; each step of a fold copies the spans found so far, so these lists are kept short.
BLOCK = 256

_SPAN = "array<struct<start:int,end:int,rank:int,kind:string,found:string>>"


def _spans(kind_: str, rank: int, pattern: str, group: int, least: int) -> Column:
    """Spans of a pattern's successive matches whose group is long enough, in text order.

    Splitting by the pattern gives the text between the matches, so running
    totals of both lengths are the matches' positions, in code points.
    """

    length = lambda x: F.length(x["gap"]) + F.coalesce(F.length(x["match"]), F.lit(0))
    block = lambda joined, b: F.slice(joined, b * BLOCK + 1, F.lit(BLOCK))

    def starts(joined: Column) -> Column:
        """Where in the text each block of matches begins."""
        blocks = F.sequence(F.lit(0), F.floor((F.size(joined) - 1) / BLOCK).cast("int"))
        sizes = F.transform(blocks, lambda b: F.aggregate(block(joined, b), F.lit(0), lambda n, x: n + length(x)))
        kind = "struct<at:int,starts:array<int>>"
        step = lambda s, n: F.struct(s["at"] + n, F.concat(s["starts"], F.array(s["at"]))).cast(kind)
        return F.aggregate(sizes, F.struct(F.lit(0), F.array().cast("array<int>")).cast(kind), step, lambda s: s["starts"])

    def spans(matches: Column, at: Column) -> Column:
        kind = f"struct<at:int,spans:{_SPAN}>"

        def step(state: Column, x: Column) -> Column:
            begin, end = state["at"] + F.length(x["gap"]), state["at"] + length(x)
            span = F.struct(begin.alias("start"), end.alias("end"), F.lit(rank).alias("rank"), F.lit(kind_).alias("kind"), x["match"].alias("found"))
            kept = F.when(F.length(x["part"]) >= least, F.array(span)).otherwise(F.array()).cast(_SPAN)
            return F.struct(end.alias("at"), F.concat(state["spans"], kept).alias("spans")).cast(kind)

        return F.aggregate(matches, F.struct(at, F.array().cast(_SPAN)).cast(kind), step, lambda s: s["spans"])

    def locate(found: Column) -> Column:
        joined = F.arrays_zip(
            F.split("text", pattern, -1).alias("gap"),
            found.alias("match"),
            (F.regexp_extract_all("text", F.lit(pattern), F.lit(group)) if group else found).alias("part"),
        )
        return let(joined, lambda all_: F.flatten(F.transform(starts(all_), lambda at, b: spans(block(all_, b), at))))

    found = F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
    return let(found, lambda m: F.when(F.size(m) > 0, locate(m)).otherwise(F.array().cast(_SPAN)))


def highest_entropy(text: Column, window: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits per character, of any ``window`` consecutive characters.

    At each step one character enters the window and one leaves it.  Each
    changes one count, and with it one term of the sum of c * log2(c), from
    which the entropy follows as log2(window) - sum / window.  ``text`` holds
    characters of ALPHABET, at least ``window`` of them.
    """
    terms = F.array(*[F.lit(c * math.log2(c) if c else 0.0) for c in range(window + 2)])
    kind = "struct<counts:array<int>,total:double,best:double>"
    zero = F.struct(F.array_repeat(F.lit(0), len(ALPHABET)), F.lit(0.0), F.lit(0.0)).cast(kind)
    places = F.transform(F.split(text, ""), lambda c: F.instr(F.lit(ALPHABET), c) - 1)
    moves = let(
        places,
        lambda p: F.transform(p, lambda x, i: F.struct(x.alias("enters"), F.when(i >= window, F.get(p, i - window)).alias("leaves"), (i >= window - 1).alias("full"))),
    )

    def step(state: Column, move: Column) -> Column:
        enters, leaves = move["enters"], move["leaves"]
        more = F.get(state["counts"], enters)
        fewer = F.get(state["counts"], leaves) + (leaves == enters).cast("int")
        total = state["total"] + F.get(terms, more + 1) - F.get(terms, more) + F.coalesce(F.get(terms, fewer - 1) - F.get(terms, fewer), F.lit(0.0))
        counts = F.transform(state["counts"], lambda c, k: c + (k == enters).cast("int") - k.eqNullSafe(leaves).cast("int"))
        bits = F.when(move["full"], math.log2(window) - total / window).otherwise(0.0)
        return F.struct(counts, total, F.greatest(state["best"], bits)).cast(kind)

    return F.aggregate(moves, zero, step, lambda state: state["best"])


def _is_random(span: Column) -> Column:
    """Whether a candidate has a window above its class's entropy and isn't on the allow-list."""
    found = span["found"]
    allowed = F.lit(False)
    for pattern in ALLOWED:
        allowed = allowed | found.rlike(pattern)
    least = F.lit(None).cast("double")
    for _, pattern, bits in reversed(CLASSES):
        least = F.when(found.rlike(pattern), bits).otherwise(least)
    return F.when(allowed, False).otherwise(highest_entropy(found) > least)


def find_secrets(docs: DataFrame) -> DataFrame:
    """Spans of secrets per document: doc_id, known (by pattern) and random (by entropy).

    A span has start and end (code points, end exclusive), kind and the text
    found.  The matches of one kind don't overlap; those of different kinds
    may.  A null or empty text has none.  Every row gives one row; only doc_id
    and text are read.  All work is on the row's own text, so nothing is shuffled.
    """
    df = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    known = F.concat(*[_spans(kind, i, *rest) for i, (kind, *rest) in enumerate(PATTERNS)])
    candidates = _spans("entropy", len(PATTERNS), CANDIDATE, 0, WINDOW)
    return df.select("doc_id", F.sort_array(known).alias("known"), F.filter(candidates, _is_random).alias("random"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in every document: counts of the known forms, their digest, and all spans."""
    found = find_secrets(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    number = lambda kind: F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *[number(kind) for kind, *_ in PATTERNS],
        F.sha2(_listed(F.col("known")), 256).alias("base_sha256"),
        _listed(F.sort_array(F.concat("known", "random"))).alias("spans"),
        F.size("random").cast("long").alias("n_entropy"),
    )
