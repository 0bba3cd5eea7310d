"""Quality rules evaluated once into a ledger of failure bits, judged later by versioned policies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aircast.llm.steps import let

SPACES = " \t\n\x0b\x0c\r"
WINDOW = 5

#: Each rule's condition for failure over the measurements, in bit order; append new rules at the end.
RULES: dict[str, str] = {
    "too_short": "n_words < 10",
    "repeated_words": "100 * n_repeat_words > 20 * n_words",
    "symbols": "5 * n_symbols > n_words",
    "duplicate_lines": "10 * n_dup_lines > 3 * n_lines",
    "shouting": "2 * n_upper > word_chars",
    "long_words": "word_chars > 20 * n_words",
}

#: The rules that reject a document, by policy version.
POLICIES: dict[str, tuple[str, ...]] = {
    "basic": ("too_short", "repeated_words"),
    "web-1": ("too_short", "repeated_words", "symbols", "shouting"),
    "web-2": ("too_short", "repeated_words", "symbols", "shouting", "duplicate_lines", "long_words"),
}


def _without(characters: str) -> Column:
    return F.length(F.translate("text", characters, ""))


def _covered(starts: Column) -> Column:
    """Words covered by windows at these ascending starts."""
    steps = F.transform(starts, lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - p, F.lit(WINDOW))))
    return F.aggregate(steps, F.lit(0), lambda total, n: total + n)


def _repeated_starts(windows: Column) -> Column:
    """Positions, ascending, of the values that occur more than once."""
    ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def twice(x: Column, i: Column, all_: Column) -> Column:
        before = F.when(i > 0, F.get(all_, i - 1)["h"] == x["h"])
        return F.coalesce(before, F.lit(False)) | F.coalesce(F.get(all_, i + 1)["h"] == x["h"], F.lit(False))

    found = let(ordered, lambda s: F.filter(s, lambda x, i: twice(x, i, s)))
    return F.sort_array(F.transform(found, lambda x: x["i"]))


def measure(docs: DataFrame) -> DataFrame:
    """The measurements all rules share, per document, from one pass over the text."""
    trimmed = F.btrim("text", F.lit(SPACES))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[ \t-\r]+"))
    lines = F.filter(F.split("text", "\n"), lambda x: F.btrim(x, F.lit(SPACES)) != "")
    df = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    df = df.select("*", words.alias("words"), lines.alias("lines"))
    hashed = let(
        F.col("words"),
        lambda w: F.transform(F.sequence(F.lit(0), F.size(w) - WINDOW), lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(WINDOW)])),
    )
    windows = F.when(F.size("words") >= WINDOW, hashed).otherwise(F.array().cast("array<bigint>"))
    repeated = let(
        windows,
        lambda g: F.when(F.size(F.array_distinct(g)) == F.size(g), F.lit(0)).otherwise(let(_repeated_starts(g), _covered)),
    )
    return df.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        _without(SPACES).cast("long").alias("word_chars"),
        (F.length("text") - _without("#*$%&|<>")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated.cast("long").alias("n_repeat_words"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.length("text") - _without("ABCDEFGHIJKLMNOPQRSTUVWXYZ")).cast("long").alias("n_upper"),
    )


def rule_ledger(docs: DataFrame, rules: dict[str, str] | None = None) -> DataFrame:
    """Measurements and failure bits per document; bit i is set when the i-th rule fails.

    A null text counts as empty and fails ``too_short``.  Every row gives one
    row, repeated ones too; only doc_id and text are read.
    """
    bits = [F.when(F.expr(test), F.lit(1 << i)).otherwise(F.lit(0)).cast("long") for i, test in enumerate((rules or RULES).values())]
    total = bits[0]
    for bit in bits[1:]:
        total = total.bitwiseOR(bit)
    return measure(docs).withColumn("failures", total)


def policy_mask(policy: str, rules: dict[str, str] | None = None) -> int:
    """The bits of the rules by which a policy rejects."""
    return sum(1 << i for i, name in enumerate(rules or RULES) if name in POLICIES[policy])


def apply_policy(ledger: DataFrame, policy: str) -> DataFrame:
    """Add ``kept``: no rule of the policy failed.  Reads the ledger, never the texts."""
    return ledger.withColumn("kept", F.col("failures").bitwiseAND(F.lit(policy_mask(policy))) == 0)


def rule_ablations(ledger: DataFrame, policy: str) -> DataFrame:
    """For each rule of a policy: documents it rejects, and those only it rejects.

    The second count is what leaving the rule out would bring back.  Documents
    are first counted by their failure bits, so at most one row per combination
    of rules is compared with the rules.
    """
    mask = policy_mask(policy)
    combos = ledger.groupBy(F.col("failures").bitwiseAND(F.lit(mask)).alias("bits")).agg(F.count("*").alias("n"))
    rules = F.array(*[F.struct(F.lit(name).alias("rule"), F.lit(1 << i).cast("long").alias("bit")) for i, name in enumerate(RULES) if name in POLICIES[policy]])
    hit = F.col("bits").bitwiseAND(F.col("r.bit")) != 0
    return (
        combos.withColumn("r", F.explode(rules))
        .groupBy(F.col("r.rule").alias("rule"))
        .agg(
            F.coalesce(F.sum(F.when(hit, F.col("n"))), F.lit(0)).alias("rejected"),
            F.coalesce(F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("n"))), F.lit(0)).alias("rejected_by_it_alone"),
        )
    )


def document_quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measurements, failure bits and the current policy's verdict for every document."""
    ledger = rule_ledger(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    base = F.col("failures").bitwiseAND(F.lit(policy_mask("basic"))) != 0
    judged = apply_policy(ledger, "web-2").withColumn("base_failed", base)
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select(*first, "n_lines", "n_upper", "failures")
