"""Forecast jobs: weather, pollutants, the combined table and the forecast index.

The chain has six stages, each written to storage before the next starts:

0. ``weather_monthly``: the monthly weather panel, computed once for the
   next two stages;
1. ``features``: monthly feature tables, one ``parameter=`` folder per pollutant;
2. ``weather_forecast``: one model per region and weather group, one
   ``variable=`` folder per group;
3. ``pollutant_forecast``: one model per region and pollutant, scored with
   the forecast weather;
4. ``combined``: six concentrations per grid region-month, zero-filled;
5. ``aqi``: sub-indices and the overall index.

A stage whose output is committed is not run again, so a restarted chain
resumes at the first unfinished stage.  Stages 1 and 2 depend only on
stage 0 and run side by side, as do stages 4 and 5, which both follow from
stage 3.  Stage 3 runs its regions in a fixed
number of hash batches, each committed on its own: a restart refits only
the batches that had not finished.  The number of Spark jobs depends on the
number of stages and batches, never on the number of regions.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aircast.constants import POLLUTANT_CODES, POLLUTANT_MODEL_WEATHER, WEATHER_VARIABLES
from aircast.operators import align
from aircast.operators.models import fit_predict
from aircast.operators.observed import score_aqi
from aircast import schemas
from aircast.operators import panel
from aircast.plans.features import (
    COUNTY_STATE,
    HISTORY_YEARS,
    _level_keys,
    pollutant_readings,
    series_from_monthly,
    weather_readings,
    weather_series,
)
from aircast.sources import tables
from aircast.sources.grids import clean_grid
from aircast.sources.sinks import write_partitioned
from aircast.sources.storage import is_committed, materialize, new_folder, read_stored

WEATHER_FEATURES = ("month", "year")
POLLUTANT_FEATURES = ("month", "year", *POLLUTANT_MODEL_WEATHER)


def forecast_grid(grid: DataFrame, level: str = "state", state: int | None = None) -> DataFrame:
    """Distinct complete grid rows at the level, optionally of one state."""
    g = clean_grid(grid, _level_keys(level))
    return g if state is None else g.where(F.col("state_code") == F.lit(state))


def weather_forecast(
    series_rows: DataFrame, grid: DataFrame, level: str = "state", learner: str = "gbt"
) -> DataFrame:
    """Forecast each weather group for every grid region-month with history.

    ``series_rows`` are :func:`aircast.plans.features.weather_series` rows
    (label = truncated monthly mean); the model per region and group uses
    month and year.  Columns: ``*keys, variable, year, month, prediction``.
    """
    keys = _level_keys(level)
    score = grid.select(
        *keys, F.explode(F.array(*[F.lit(v) for v in WEATHER_VARIABLES])).alias("variable"), "year", "month"
    )
    train = series_rows.select(*keys, "variable", "year", "month", F.col("label").cast("double").alias("label"))
    preds = fit_predict(train, score, [*keys, "variable"], list(WEATHER_FEATURES), "label", learner)
    return preds.select(*keys, "variable", "year", "month", "prediction")


def pollutant_training_rows(features: DataFrame) -> DataFrame:
    """Feature rows usable for training: no null among the features and the label."""
    return features.dropna(subset=[*POLLUTANT_FEATURES, "max_value"])


def pollutant_scoring_rows(grid: DataFrame, weather_pred: DataFrame, level: str = "state") -> DataFrame:
    """Grid rows with the forecast weather of their region-month (0 where none), per pollutant."""
    keys = _level_keys(level)
    aligned = align.align_weather_forecasts(grid, weather_pred, keys, fill=0.0, how="left")
    return aligned.select(
        *keys,
        F.explode(F.array(*[F.lit(c) for c in POLLUTANT_CODES])).alias("parameter"),
        "year",
        "month",
        *POLLUTANT_MODEL_WEATHER,
    )


def pollutant_forecast(
    features: DataFrame, scoring: DataFrame, level: str = "state", learner: str = "gbt"
) -> DataFrame:
    """Forecast each pollutant's monthly mean daily maximum from forecast weather.

    Columns: ``*keys, parameter, year, month, am_temp, am_press, am_wind,
    am_rh, prediction``.
    """
    keys = _level_keys(level)
    train = pollutant_training_rows(features).select(*keys, "parameter", *POLLUTANT_FEATURES, "max_value")
    preds = fit_predict(train, scoring, [*keys, "parameter"], list(POLLUTANT_FEATURES), "max_value", learner)
    return preds.select(*keys, "parameter", "year", "month", *POLLUTANT_MODEL_WEATHER, "prediction")


def _region_batch(keys: tuple[str, ...], batches: int) -> F.Column:
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(batches))


def run_in_region_batches(
    spark: SparkSession,
    path: str,
    keys: tuple[str, ...],
    batches: int,
    compute: Callable[[F.Column], DataFrame],
    partition_by: str,
    schema: T.StructType,
) -> DataFrame:
    """Compute and commit output per region batch, skipping committed batches.

    ``compute(condition)`` returns the output for regions matching the
    condition.  Each batch is written to ``<path>/batch=<b>`` by its own
    job, so finished regions survive a stop and are not refitted.  The
    batch jobs are independent and are submitted together, so they share
    the cluster instead of queueing behind one another.
    """

    def run(b: int) -> None:
        cond = _region_batch(keys, batches) == F.lit(b)
        write_partitioned(compute(cond), f"{path}/batch={b}", [partition_by], rebalance=False, replace_all=True)

    todo = [b for b in range(batches) if not is_committed(spark, f"{path}/batch={b}")]
    if todo:
        with ThreadPoolExecutor(max_workers=len(todo)) as pool:
            for done in [pool.submit(run, b) for b in todo]:
                done.result()
    return read_stored(spark, path, schemas.with_batch(schema)).drop("batch")


def require_settings(spark: SparkSession, path: str, settings: dict[str, object]) -> None:
    """Store a run's settings at ``path``, or fail if a run with others has begun there."""
    text = json.dumps(settings, sort_keys=True)
    if not is_committed(spark, path):
        spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode("overwrite").text(path)
    elif (stored := spark.read.text(path).first()[0]) != text:
        raise ValueError(f"the folder holds a run with other settings: {stored}, not {text}")


def grid_digest(grid: DataFrame) -> str:
    """The same text for the same distinct rows, in any order."""
    rows, mixed = grid.agg(F.count("*"), F.bit_xor(F.xxhash64(*sorted(grid.columns)))).first()
    return f"{rows} rows, {mixed}"


def forecast_air_quality(
    spark: SparkSession,
    pollutant_raw: DataFrame,
    weather_raw: DataFrame,
    grid: DataFrame,
    out_dir: str,
    level: str = "state",
    years: tuple[int, int] = HISTORY_YEARS,
    state: int | None = None,
    learner: str = "gbt",
    region_batches: int = 4,
    stop_after: str | None = None,
) -> dict[str, DataFrame]:
    """Run the whole chain from daily readings to the forecast index.

    Every stage's output lands under ``out_dir`` (see the module notes) and
    is read back from there, so each stage starts from stored rows rather
    than a growing lineage.  The arguments are stored too, with a digest of
    the grid, and a rerun with others is an error.  ``stop_after`` ends the chain after the named
    stage.  Returns the stored tables of the stages that ran or were found.
    """
    keys = _level_keys(level)
    g = forecast_grid(grid, level, state)
    settings = {"level": level, "years": list(years), "state": state, "learner": learner, "region_batches": region_batches, "grid": grid_digest(g)}
    require_settings(spark, f"{out_dir}/settings", settings)
    out: dict[str, DataFrame] = {}

    # The monthly weather panel feeds both the feature table and the weather
    # models, so the daily weather readings are scanned once.
    path = f"{out_dir}/weather_monthly"
    if not is_committed(spark, path):
        typed_weather = weather_readings(weather_raw, level, years, state)
        panel.monthly_weather_means(typed_weather, keys).write.mode("overwrite").parquet(path)
    weather_monthly = read_stored(spark, path, schemas.weather_monthly_schema(keys))

    # Feature tables and weather forecasts both start from the monthly
    # weather panel and not from each other, so their jobs run side by side.
    features_path = f"{out_dir}/features"
    weather_path = f"{out_dir}/weather_forecast"

    def build_features() -> None:
        if not is_committed(spark, features_path):
            pollutant = pollutant_readings(pollutant_raw, level, years, state)
            rows = panel.feature_table(
                panel.monthly_pollutant_stats(pollutant, keys),
                panel.weather_features_from_monthly(weather_monthly, keys),
                keys,
            )
            write_partitioned(rows, features_path, ["parameter"], replace_all=True)

    def build_weather_forecast() -> None:
        if stop_after != "features" and not is_committed(spark, weather_path):
            series = series_from_monthly(weather_monthly, level)
            pred = weather_forecast(series, g, level, learner)
            write_partitioned(pred, weather_path, ["variable"], rebalance=False, replace_all=True)

    with ThreadPoolExecutor(max_workers=2) as pool:
        for done in [pool.submit(build_features), pool.submit(build_weather_forecast)]:
            done.result()
    out["features"] = read_stored(spark, features_path, schemas.feature_schema(keys))
    if stop_after == "features":
        return out
    out["weather_forecast"] = read_stored(spark, weather_path, schemas.weather_forecast_schema(keys))
    if stop_after == "weather_forecast":
        return out

    path = f"{out_dir}/pollutant_forecast"
    features = out["features"]
    scoring = pollutant_scoring_rows(g, out["weather_forecast"], level)
    out["pollutant_forecast"] = run_in_region_batches(
        spark,
        path,
        keys,
        region_batches,
        lambda cond: pollutant_forecast(features.where(cond), scoring.where(cond), level, learner),
        "parameter",
        schemas.pollutant_forecast_schema(keys),
    )
    if stop_after == "pollutant_forecast":
        return out

    # The combined table and the index table both follow from the stored
    # pollutant forecasts, so their writes run side by side.
    combined_path = f"{out_dir}/combined"
    aqi_path = f"{out_dir}/aqi"
    combined = align.combine_pollutants(g, out["pollutant_forecast"], keys, fill=0.0, how="full")

    def write_combined() -> None:
        if not is_committed(spark, combined_path):
            combined.write.mode("overwrite").parquet(combined_path)

    def write_index() -> None:
        if stop_after != "combined" and not is_committed(spark, aqi_path):
            score_aqi(combined, keys, keep_concentrations=True).write.mode("overwrite").parquet(aqi_path)

    with ThreadPoolExecutor(max_workers=2) as pool:
        for done in [pool.submit(write_combined), pool.submit(write_index)]:
            done.result()
    out["combined"] = spark.read.parquet(combined_path)
    if stop_after == "combined":
        return out
    out["aqi"] = spark.read.parquet(aqi_path)
    return out


# ---------------------------------------------------------------- jobs


def _chain(spark: SparkSession, data_dir: str, level: str, stop_after: str | None, out_dir: str | None = None) -> dict[str, DataFrame]:
    grid = tables.read_state_grid(spark, data_dir) if level == "state" else tables.read_county_grid(spark, data_dir)
    return forecast_air_quality(
        spark,
        tables.read_pollutant_daily(spark, data_dir),
        tables.read_weather_daily(spark, data_dir),
        grid,
        out_dir or new_folder(spark, f"{level}_forecast"),
        level=level,
        state=None if level == "state" else COUNTY_STATE,
        stop_after=stop_after,
    )


def run_state_chain(spark: SparkSession, data_dir: str) -> str:
    """Run the state chain and return the folder that holds its stage tables."""
    folder = new_folder(spark, "state_forecast")
    _chain(spark, data_dir, "state", None, folder)
    return folder


def state_chain(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """All stored stage tables of the state chain, by name."""
    return _chain(spark, data_dir, "state", None)


def _weather_job(spark: SparkSession, data_dir: str, level: str, learner: str, store: bool) -> DataFrame:
    keys = _level_keys(level)
    state = None if level == "state" else COUNTY_STATE
    grid = tables.read_state_grid(spark, data_dir) if level == "state" else tables.read_county_grid(spark, data_dir)
    series = weather_series(tables.read_weather_daily(spark, data_dir), level, HISTORY_YEARS, state)
    pred = weather_forecast(series, forecast_grid(grid, level, state), level, learner)
    if not store:
        return pred
    path = new_folder(spark, f"{level}_weather_forecast")
    write_partitioned(pred, path, ["variable"], rebalance=False)
    return read_stored(spark, path, schemas.weather_forecast_schema(keys))


def state_weather_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """2018 monthly weather per grid state with one boosted-tree model per state and group."""
    return _weather_job(spark, data_dir, "state", "gbt", store=True)


def county_weather_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """2018 monthly weather per grid county of state 6, one boosted-tree model per county and group."""
    return _weather_job(spark, data_dir, "county", "gbt", store=True)


def grouped_linear_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """State weather forecasts with one least-squares line per series (month and year)."""
    return _weather_job(spark, data_dir, "state", "linear", store=False)


def grouped_random_forest_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """State weather forecasts with one 20-tree random forest per series."""
    return _weather_job(spark, data_dir, "state", "random_forest", store=False)


def grouped_decision_tree_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """State weather forecasts with one depth-5 regression tree per series."""
    return _weather_job(spark, data_dir, "state", "decision_tree", store=False)


def state_pollutant_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """2018 pollutant forecasts per grid state from forecast weather (stages 1-3 of the chain)."""
    pred = _chain(spark, data_dir, "state", "pollutant_forecast")["pollutant_forecast"]
    return pred.select("state_code", "parameter", "year", "month", *POLLUTANT_MODEL_WEATHER, "prediction")


def county_pollutant_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """2018 pollutant forecasts per grid county of state 6 from forecast county weather."""
    pred = _chain(spark, data_dir, "county", "pollutant_forecast")["pollutant_forecast"]
    return pred.select(
        "state_code", "county_code", "parameter", "year", "month", *POLLUTANT_MODEL_WEATHER, "prediction"
    )


def gap_filled_forecast(chain: dict[str, DataFrame], grid: DataFrame, learner: str = "gbt") -> DataFrame:
    """The state forecast with one national model per pollutant wherever a state has none of its own.

    The national model learns from all states' rows, without the state as a
    feature, and predicts where all four weather groups are forecast.
    Pollutants that neither covers stay null and don't enter the index, which
    is null if there are none.  ``state_models`` and ``national_models`` count
    the predictions of each kind.
    """
    keys, month = ["state_code"], ["state_code", "year", "month"]
    own, weather = chain["pollutant_forecast"], chain["weather_forecast"]
    covered = weather.groupBy(*month).agg(F.count_distinct("variable").alias("n")).where(F.col("n") == len(WEATHER_VARIABLES))
    missing = pollutant_scoring_rows(grid, weather).join(covered, month, "left_semi").join(own.select("state_code", "parameter").distinct(), ["state_code", "parameter"], "left_anti")
    train = pollutant_training_rows(chain["features"]).select("parameter", *POLLUTANT_FEATURES, "max_value")
    national = fit_predict(train, missing, ["parameter"], list(POLLUTANT_FEATURES), "max_value", learner)
    kinds = own.select(*month, "parameter", "prediction", F.lit(True).alias("own")).unionByName(national.select(*month, "parameter", "prediction", F.lit(False).alias("own")))
    kinds = materialize(kinds)
    index = score_aqi(align.combine_pollutants(grid, kinds, keys, fill=None, how="left"), keys, keep_concentrations=True)
    count = lambda own: F.count(F.when(F.col("own") == own, 1)).cast("int")
    counts = kinds.groupBy(*month).agg(count(True).alias("state_models"), count(False).alias("national_models"))
    return index.join(counts, month, "left").na.fill(0, ["state_models", "national_models"]).select(*month, *_CONC, "global_aqi", "state_models", "national_models")


def gap_filled_air_quality_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2018 index per grid state-month, with national models where a state has none of its own."""
    grid = forecast_grid(tables.read_state_grid(spark, data_dir))
    return gap_filled_forecast(_chain(spark, data_dir, "state", "pollutant_forecast"), grid)


_CONC = [f"max_value_pred_{c}" for c in POLLUTANT_CODES]
_AQI = [f"aqi_{c}" for c in POLLUTANT_CODES]


def state_air_quality_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole state chain: features to the 2018 forecast index, one row per grid state-month."""
    aqi = _chain(spark, data_dir, "state", None)["aqi"]
    return aqi.select("state_code", "month", "year", *_CONC, *_AQI, "global_aqi")


def county_air_quality_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole county chain for state 6, one row per grid county-month."""
    aqi = _chain(spark, data_dir, "county", None)["aqi"]
    return aqi.select("state_code", "county_code", "month", "year", *_CONC, *_AQI, "global_aqi")
