"""The monthly panel: daily readings reduced to one row per region, series and month.

All operators take typed readings (:mod:`aircast.sources.readings`) and a list
of region ``keys`` (``["state_code"]`` or ``["state_code", "county_code"]``),
so one function serves every geography.  Each is a single hash aggregation
whose partial phase runs before the shuffle, so a region holding a large
share of the rows costs one partial row per task, not a hot reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aircast.constants import WEATHER_FEATURE, WEATHER_VARIABLES

POLLUTANT_MEASURES = ("observation_count", "observation_percent", "max_value", "max_hour", "arithmetic_mean")
WEATHER_COLUMNS = tuple(WEATHER_FEATURE[v] for v in WEATHER_VARIABLES)


def monthly_pollutant_stats(readings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Unweighted monthly means of the five daily measures per pollutant and region.

    ``max_value`` is the mean of the daily maxima and ``max_hour`` the mean hour
    of the maximum.  Means ignore nulls.  Columns: ``parameter, *keys, year,
    month`` and the five measures.
    """
    return readings.groupBy("parameter", *keys, "year", "month").agg(
        *[F.avg(m).alias(m) for m in POLLUTANT_MEASURES]
    )


def monthly_weather_means(readings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Monthly mean of ``arithmetic_mean`` per weather group and region.

    Every row of the group counts, whatever its parameter code or unit.
    Columns: ``variable, *keys, year, month, mean, rows``.
    """
    return readings.groupBy("variable", *keys, "year", "month").agg(
        F.avg("arithmetic_mean").alias("mean"), F.count(F.lit(1)).alias("rows")
    )


def weather_features(readings: DataFrame, keys: Sequence[str], complete_only: bool = True) -> DataFrame:
    """One row per region-month with the four weather group means side by side.

    Columns ``am_wind, am_temp, am_rh, am_press``.  With ``complete_only`` a
    month is kept only if every group has at least one row, even one whose
    values are all null (its mean is then null).  One aggregation with
    conditional aggregates replaces four aggregations and four joins.
    """
    aggs = []
    for var in WEATHER_VARIABLES:
        is_var = F.col("variable") == F.lit(var)
        aggs.append(F.avg(F.when(is_var, F.col("arithmetic_mean"))).alias(WEATHER_FEATURE[var]))
        aggs.append(F.count(F.when(is_var, F.lit(1))).alias(f"_n_{var}"))
    wide = readings.groupBy(*keys, "year", "month").agg(*aggs)
    if complete_only:
        cond = None
        for var in WEATHER_VARIABLES:
            c = F.col(f"_n_{var}") > 0
            cond = c if cond is None else cond & c
        wide = wide.where(cond)
    return wide.drop(*[f"_n_{v}" for v in WEATHER_VARIABLES])


def weather_features_from_monthly(
    weather_monthly: DataFrame, keys: Sequence[str], complete_only: bool = True
) -> DataFrame:
    """:func:`weather_features` computed from :func:`monthly_weather_means` rows.

    A group's monthly mean over all its rows is exactly the column the
    feature table needs, and ``rows`` tells whether the group is present, so
    jobs that already hold the monthly weather panel never rescan the daily
    readings.
    """
    aggs = []
    for var in WEATHER_VARIABLES:
        is_var = F.col("variable") == F.lit(var)
        aggs.append(F.max(F.when(is_var, F.col("mean"))).alias(WEATHER_FEATURE[var]))
        aggs.append(F.max(F.when(is_var, F.col("rows"))).alias(f"_n_{var}"))
    wide = weather_monthly.groupBy(*keys, "year", "month").agg(*aggs)
    if complete_only:
        cond = None
        for var in WEATHER_VARIABLES:
            c = F.coalesce(F.col(f"_n_{var}"), F.lit(0)) > 0
            cond = c if cond is None else cond & c
        wide = wide.where(cond)
    return wide.drop(*[f"_n_{v}" for v in WEATHER_VARIABLES])


def feature_table(pollutant_monthly: DataFrame, weather_wide: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Attach the month's weather means to each pollutant-month (inner join).

    A pollutant-month survives only when its region-month has all four
    weather groups.  Both sides are already monthly aggregates, so the join
    moves a few rows per region-month; adaptive execution broadcasts the
    weather side at run time when its measured size allows it.
    """
    joined = pollutant_monthly.join(weather_wide, [*keys, "year", "month"], "inner")
    return joined.select(
        "parameter", *keys, "year", "month", *POLLUTANT_MEASURES, *WEATHER_COLUMNS
    )


def series_history(
    pollutant: DataFrame, weather: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Region-series-months that hold at least one usable value.

    A pollutant series is its code, with a non-null ``max_value``; a weather
    series is its group, with a non-null ``arithmetic_mean``.  Columns:
    ``*keys, series, year, month`` (distinct).
    """
    p = pollutant.where(F.col("max_value").isNotNull()).select(
        *keys, F.col("parameter").alias("series"), "year", "month"
    )
    w = weather.where(F.col("arithmetic_mean").isNotNull()).select(
        *keys, F.col("variable").alias("series"), "year", "month"
    )
    return p.unionByName(w).distinct()


def regions_with_history(pollutant: DataFrame, weather: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Regions that get a model: one row per region and series with ``months`` of history."""
    return (
        series_history(pollutant, weather, keys)
        .groupBy(*keys, "series")
        .agg(F.count(F.lit(1)).cast("int").alias("months"))
    )


def incomplete_weather_months(pollutant: DataFrame, weather: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Region-months with pollutant rows but no row at all in some weather group.

    ``missing`` lists the absent groups alphabetically; ``pollutant_rows``
    counts the month's pollutant rows.
    """
    p = pollutant.groupBy(*keys, "year", "month").agg(F.count(F.lit(1)).alias("pollutant_rows"))
    present = weather.groupBy(*keys, "year", "month").agg(
        F.collect_set("variable").alias("_present")
    )
    expected = F.array(*[F.lit(v) for v in sorted(WEATHER_VARIABLES)])
    joined = p.join(present, [*keys, "year", "month"], "left")
    missing = F.array_sort(
        F.array_except(expected, F.coalesce(F.col("_present"), F.array().cast("array<string>")))
    )
    return (
        joined.select(*keys, "year", "month", missing.alias("missing"), "pollutant_rows")
        .where(F.size("missing") > 0)
    )


def truncated_labels(weather_monthly: DataFrame) -> DataFrame:
    """Weather monthly means truncated toward zero into integer labels.

    Months with a null mean are dropped.  Input columns: those of
    :func:`monthly_weather_means`; adds ``label``.
    """
    return weather_monthly.where(F.col("mean").isNotNull()).withColumn(
        "label", F.col("mean").cast("int")
    )


def training_window(
    series_rows: DataFrame,
    series: Sequence[str],
    n: int = 60,
    newest: bool = False,
) -> DataFrame:
    """Keep each series' ``n`` earliest months by year then month (latest with ``newest``).

    Spark plans the ranking filter as a per-partition group limit ahead of
    the window's shuffle, so at most ``n`` rows per series and task cross the
    network.
    """
    order = [F.col("year").desc(), F.col("month").desc()] if newest else [F.col("year"), F.col("month")]
    w = Window.partitionBy(*series).orderBy(*order)
    return series_rows.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= n).drop("_rank")


def calendar_month_means(
    weather: DataFrame, keys: Sequence[str], variable: str, year: int
) -> DataFrame:
    """Mean of a weather group per region and calendar month of one year.

    Only non-null values count.  Columns: ``*keys, month, mean, rows``.
    """
    return (
        weather.where(
            (F.col("variable") == F.lit(variable))
            & (F.col("year") == F.lit(year))
            & F.col("arithmetic_mean").isNotNull()
        )
        .groupBy(*keys, "month")
        .agg(F.avg("arithmetic_mean").alias("mean"), F.count(F.lit(1)).alias("rows"))
    )


def year_over_year_change(monthly: DataFrame, keys: Sequence[str], value: str = "mean") -> DataFrame:
    """Each region-month's value next to the same month of the year before.

    The previous year is matched exactly (``year - 1``) by an equi-join of the
    monthly table with itself shifted one year, not by position, so a gap year
    gives no row.  Columns: ``*keys, year, month, current, previous, change``.
    """
    cur = monthly.select(*keys, "year", "month", F.col(value).alias("current"))
    prev = monthly.select(
        *keys, (F.col("year") + 1).alias("year"), "month", F.col(value).alias("previous")
    )
    return (
        cur.join(prev, [*keys, "year", "month"], "inner")
        .where(F.col("current").isNotNull() & F.col("previous").isNotNull())
        .withColumn("change", F.col("current") - F.col("previous"))
    )


def cast_columns(df: DataFrame, schema) -> DataFrame:
    """Columns of ``schema`` taken by name and cast with ``try_cast``.

    A value that does not fit its type becomes null instead of failing the
    job; rows whose key columns end up null can then be dropped by the caller.
    """
    return df.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields])


def fill_missing(df: DataFrame, columns: Sequence[str], value: float | None = 0.0) -> DataFrame:
    """Replace nulls in ``columns`` by ``value``; ``None`` keeps the nulls."""
    return df if value is None else df.fillna(value, subset=list(columns))


def tag_series(df: DataFrame, **labels: object) -> DataFrame:
    """Add constant label columns, e.g. ``tag_series(pred, parameter="44201")``."""
    return df.withColumns({k: F.lit(v) for k, v in labels.items()})


def select_region(df: DataFrame, **region: object) -> DataFrame:
    """Rows of one region, e.g. ``select_region(df, state_code=6, county_code=37)``."""
    cond = None
    for k, v in region.items():
        c = F.col(k) == F.lit(v)
        cond = c if cond is None else cond & c
    return df if cond is None else df.where(cond)


def sort_panel(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows ordered by region, year and month, for export."""
    return df.orderBy(*keys, "year", "month")


def stack_tables(frames: Sequence[DataFrame]) -> DataFrame:
    """Append frames by column name, keeping duplicates."""
    from functools import reduce

    return reduce(lambda a, b: a.unionByName(b), frames)
