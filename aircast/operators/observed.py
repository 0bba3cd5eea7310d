"""Observed air quality: index values computed from, or reported with, the readings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aircast.constants import DEFINING_PARAMETER_NAMES, POLLUTANT_CODES
from aircast.functions.aqi import aqi_subindex, aqi_subindex_by_code, overall_aqi
from aircast.functions.validate import code_value, is_all_digits, is_valid_date, parsed_date

AQI_COLUMNS = tuple(f"aqi_{c}" for c in POLLUTANT_CODES)


def reading_subindex(readings: DataFrame) -> DataFrame:
    """Every typed reading with the sub-index of its daily maximum.

    Columns: ``state_code, county_code, site_num, parameter, poc, date_local,
    sample_duration, event_type, first_max_value, subindex``.
    """
    return readings.select(
        "state_code",
        "county_code",
        "site_num",
        "parameter",
        "poc",
        "date_local",
        "sample_duration",
        "event_type",
        F.col("max_value").alias("first_max_value"),
        aqi_subindex_by_code(F.col("max_value"), F.col("parameter")).alias("subindex"),
    )


def monthly_concentrations(readings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Mean daily maximum per region-month for each of the six pollutants, side by side.

    One aggregation with a conditional mean per pollutant.  A pollutant with
    no value in the month gets 0.  Columns: ``*keys, year, month,
    max_value_pred_<code>``.
    """
    aggs = [
        F.coalesce(F.avg(F.when(F.col("parameter") == F.lit(c), F.col("max_value"))), F.lit(0.0)).alias(
            f"max_value_pred_{c}"
        )
        for c in POLLUTANT_CODES
    ]
    return readings.groupBy(*keys, "year", "month").agg(*aggs)


def score_aqi(combined: DataFrame, keys: Sequence[str], keep_concentrations: bool = False) -> DataFrame:
    """Six sub-indices and their maximum ``global_aqi`` for each row of concentrations.

    ``combined`` holds ``max_value_pred_<code>`` columns; the result keeps the
    row's other key columns.  One projection of native expressions: no
    shuffle and no Python.
    """
    conc = [f"max_value_pred_{c}" for c in POLLUTANT_CODES]
    base = [c for c in combined.columns if c not in conc]
    subs = [aqi_subindex(F.col(f"max_value_pred_{c}"), c).alias(f"aqi_{c}") for c in POLLUTANT_CODES]
    out = combined.select(*base, *(conc if keep_concentrations else []), *subs)
    return out.withColumn("global_aqi", overall_aqi(AQI_COLUMNS))


def monthly_observed_aqi(readings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Observed monthly index per region: sub-indices of the mean daily maxima.

    Columns: ``*keys, year, month, aqi_<code>..., global_aqi``.
    """
    return score_aqi(monthly_concentrations(readings, keys), keys)


def county_daily_aqi(readings: DataFrame, keys: Sequence[str] = ("state_code", "county_code")) -> DataFrame:
    """Daily index per region: the largest sub-index of the day's readings.

    ``defining_parameter`` is the code reaching it (smallest code on ties),
    ``n_parameters`` counts codes with a non-null sub-index.  A single
    aggregation: the maximum of ``(subindex, -code)`` picks value and code
    together, and the set of codes is bounded by the six pollutants, so
    partial aggregation keeps a busy county-day cheap.
    """
    sub = aqi_subindex_by_code(F.col("max_value"), F.col("parameter"))
    scored = readings.select(*keys, "date_local", "parameter", sub.alias("subindex")).where(
        F.col("subindex").isNotNull()
    )
    best = F.max(F.struct(F.col("subindex"), (-F.col("parameter").cast("int")).alias("neg_code")))
    agg = scored.groupBy(*keys, "date_local").agg(
        best.alias("_best"), F.collect_set("parameter").alias("_codes")
    )
    return agg.select(
        *keys,
        "date_local",
        F.col("_best.subindex").alias("aqi"),
        F.lpad((-F.col("_best.neg_code")).cast("string"), 5, "0").alias("defining_parameter"),
        F.size("_codes").cast("int").alias("n_parameters"),
    )


def valid_reported_aqi(reported: DataFrame, keys: Sequence[str] = ("state_code", "county_code")) -> DataFrame:
    """Reported daily county index rows with a real date and all-digit codes, typed.

    Columns: ``*keys`` (int), ``date_local`` (date), ``year``, ``month``,
    ``aqi``, ``defining_parameter``.
    """
    cond = is_valid_date("date_local")
    for k in keys:
        cond = cond & is_all_digits(k)
    d = parsed_date("date_local")
    return reported.where(cond).select(
        *[code_value(k).alias(k) for k in keys],
        d.alias("date_local"),
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.col("aqi").cast("int").alias("aqi"),
        F.col("defining_parameter"),
    )


def reported_vs_computed(computed: DataFrame, reported: DataFrame) -> DataFrame:
    """Computed daily county index next to the agency's reported one.

    ``reported`` is :func:`valid_reported_aqi` output.  Of several rows for a
    reported county-day, the one with the highest index counts.
    """
    keys = ["state_code", "county_code", "date_local"]
    rep = (
        reported.groupBy(*keys)
        .agg(F.max(F.struct("aqi", "defining_parameter")).alias("top"))
        .select(*keys, F.col("top.aqi").alias("reported_aqi"), F.col("top.defining_parameter").alias("reported_parameter"))
    )
    name_matches = None
    for name, codes in DEFINING_PARAMETER_NAMES.items():
        cond = (F.col("reported_parameter") == F.lit(name)) & F.col("defining_parameter").isin(*codes)
        name_matches = cond if name_matches is None else name_matches | cond
    return computed.join(rep, keys, "inner").select(
        *keys,
        F.col("aqi").alias("computed_aqi"),
        F.col("reported_aqi"),
        (F.col("aqi") - F.col("reported_aqi")).alias("diff"),
        F.coalesce(name_matches, F.lit(False)).alias("same_pollutant"),
    )


def unhealthy_days(daily: DataFrame, threshold: float = 100.0) -> DataFrame:
    """County-days above ``threshold`` per state, month and defining pollutant."""
    return (
        daily.where(F.col("aqi") > F.lit(threshold))
        .groupBy(
            "state_code",
            F.year("date_local").alias("year"),
            F.month("date_local").alias("month"),
            "defining_parameter",
        )
        .agg(
            F.count(F.lit(1)).alias("days"),
            F.count_distinct("county_code").alias("counties"),
            F.max("aqi").alias("worst_aqi"),
        )
    )


def county_unhealthy_days(daily: DataFrame, threshold: float = 100.0) -> DataFrame:
    """Days above ``threshold`` per county, month and defining pollutant, with the worst index."""
    return (
        daily.where(F.col("aqi") > F.lit(threshold))
        .groupBy(
            "state_code",
            "county_code",
            F.year("date_local").alias("year"),
            F.month("date_local").alias("month"),
            "defining_parameter",
        )
        .agg(F.count(F.lit(1)).alias("days"), F.max("aqi").alias("worst_aqi"))
    )


def monthly_reported_aqi(reported: DataFrame) -> DataFrame:
    """Mean, count and worst of the reported daily county index per state-month."""
    return reported.groupBy("state_code", "year", "month").agg(
        F.avg("aqi").alias("mean_aqi"),
        F.count(F.lit(1)).alias("county_days"),
        F.max("aqi").alias("worst_aqi"),
    )
