"""Data-quality reports that size the cleaning a load must do."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Natural key of a daily pollutant reading.
NATURAL_KEY: tuple[str, ...] = (
    "state_code",
    "county_code",
    "site_num",
    "parameter_code",
    "poc",
    "date_local",
    "sample_duration",
    "event_type",
)


def digest(df: DataFrame, columns: Sequence[str]) -> Column:
    """16 bytes of SHA-256 over the values of ``columns``: equal for equal values only.

    Null equals null, NaN equals NaN and 0.0 equals -0.0.  Each value is
    preceded by its length, so no text can pass for two others.
    """
    types, parts = dict(df.dtypes), []
    for c in columns:
        value = F.col(c) + F.lit(0).cast(types[c]) if types[c] in ("double", "float") else F.col(c)
        text = value.cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.unhex(F.substring(F.sha2(F.concat(*parts), 256), 1, 32))


def duplicate_report(raw_valid: DataFrame, group: Sequence[str]) -> DataFrame:
    """Rows, exact repeats and revised natural keys per ``group``.

    ``raw_valid`` holds valid raw rows with every raw column plus the
    ``group`` columns.  ``repeated_rows`` is rows minus distinct rows over all
    raw columns (Spark's grouping treats nulls and NaN as equal to
    themselves); ``revised_keys`` counts natural keys with more than one
    distinct ``date_of_last_change``.

    Rows travel as digests of their columns and of their natural key, dealt
    by key once; both groupings below then work where the rows are.
    """
    raw_cols = [c for c in raw_valid.columns if c not in group]
    rows = raw_valid.select(
        *group, "date_of_last_change", digest(raw_valid, [*group, *NATURAL_KEY]).alias("_key"), digest(raw_valid, raw_cols).alias("_row")
    ).repartition("_key")
    per_row = rows.groupBy(*group, "_key", "_row", "date_of_last_change").agg(F.count(F.lit(1)).alias("_copies"))
    changed = F.col("date_of_last_change")
    per_key = per_row.groupBy(*group, "_key").agg(
        F.sum("_copies").alias("_rows"),
        F.count(F.lit(1)).alias("_distinct"),
        (F.min(changed) < F.max(changed)).alias("_revised"),
    )
    return per_key.groupBy(*group).agg(
        F.sum("_rows").alias("rows"),
        (F.sum("_rows") - F.sum("_distinct")).alias("repeated_rows"),
        F.count_if("_revised").alias("revised_keys"),
    )


def monitor_coverage(
    readings: DataFrame, approximate: bool = False, rsd: float = 0.02, keys: Sequence[str] = ("state_code",)
) -> DataFrame:
    """Monitors, instruments, days with data and rows per region, pollutant and year.

    With ``approximate`` the three distinct counts are HyperLogLog++
    estimates (relative standard deviation ``rsd``), which need one pass and
    a fixed-size sketch per group instead of a distinct shuffle per count.
    """
    monitor = F.struct("county_code", "site_num")
    instrument = F.struct("county_code", "site_num", "poc")
    if approximate:
        counts = [
            F.approx_count_distinct(monitor, rsd).alias("monitors"),
            F.approx_count_distinct(instrument, rsd).alias("instruments"),
            F.approx_count_distinct("date_local", rsd).alias("days"),
        ]
    else:
        counts = [
            F.count_distinct(monitor).alias("monitors"),
            F.count_distinct(instrument).alias("instruments"),
            F.count_distinct("date_local").alias("days"),
        ]
    return readings.groupBy(*keys, "parameter", "year").agg(*counts, F.count(F.lit(1)).alias("rows"))


def daily_max_quantiles(readings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of daily maxima per state, pollutant and year.

    ``percentile_approx`` keeps a mergeable quantile sketch per group; with
    ``accuracy`` 10000 the rank error is at most n/10000.
    """
    v = readings.where(F.col("max_value").isNotNull())
    q = F.percentile_approx("max_value", [0.5, 0.9], accuracy)
    return (
        v.groupBy("state_code", "parameter", "year")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("state_code", "parameter", "year", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
    )


def unit_conflicts(weather: DataFrame, keys: Sequence[str] = ("state_code",)) -> DataFrame:
    """Region-month-parameters reported in more than one unit.

    ``units`` lists the units alphabetically; ``rows`` counts the group's rows.
    The set of units per group is small, so ``collect_set`` is bounded.
    """
    return (
        weather.groupBy(*keys, "year", "month", "parameter_code")
        .agg(F.array_sort(F.collect_set("units_of_measure")).alias("units"), F.count(F.lit(1)).alias("rows"))
        .where(F.size("units") > 1)
    )


def restated_rows(
    before: DataFrame, after: DataFrame, key: Sequence[str], measures: Sequence[str], rel_tol: float = 1e-9
) -> DataFrame:
    """Rows of a keyed table that differ between two builds.

    ``change`` is 'added' (after only), 'removed' (before only) or 'changed'
    (some measure differs by more than ``rel_tol`` relative, or null versus
    non-null).  Also reports ``max_value_before`` and ``max_value_after``.
    """
    b = before.select(*key, *[F.col(m).alias(f"{m}__b") for m in measures], F.lit(True).alias("_in_b"))
    a = after.select(*key, *[F.col(m).alias(f"{m}__a") for m in measures], F.lit(True).alias("_in_a"))
    j = b.join(a, list(key), "full")
    differs = None
    for m in measures:
        x, y = F.col(f"{m}__b"), F.col(f"{m}__a")
        scale = F.greatest(F.abs(x), F.abs(y), F.lit(1e-300))
        d = F.when(x.isNull() & y.isNull(), F.lit(False)).when(x.isNull() | y.isNull(), F.lit(True)).otherwise(
            F.abs(x - y) > F.lit(rel_tol) * scale
        )
        differs = d if differs is None else differs | d
    change = (
        F.when(F.col("_in_b").isNull(), F.lit("added"))
        .when(F.col("_in_a").isNull(), F.lit("removed"))
        .when(differs, F.lit("changed"))
    )
    return (
        j.select(
            *key,
            change.alias("change"),
            F.col("max_value__b").alias("max_value_before"),
            F.col("max_value__a").alias("max_value_after"),
        )
        .where(F.col("change").isNotNull())
    )
