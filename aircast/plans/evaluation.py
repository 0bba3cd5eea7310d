"""Model evaluation jobs: held-out and cross-validated error, model choice and its forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aircast.constants import LEARNERS, WEATHER_VARIABLES
from aircast.operators import evaluation as ev
from aircast.operators import panel
from aircast.operators.dedup import comparable_weather, latest_revisions
from aircast.operators.models import fit_predict, fit_predict_learners
from aircast.operators.observed import monthly_observed_aqi
from aircast.plans.features import COUNTY_STATE, HISTORY_YEARS, feature_rows, pollutant_readings, weather_series, write_feature_tables
from aircast.plans.forecast import (
    POLLUTANT_FEATURES,
    WEATHER_FEATURES,
    forecast_air_quality,
    forecast_grid,
    pollutant_scoring_rows,
    pollutant_training_rows,
    weather_forecast,
)
from aircast.plans.ingest import NATURAL_KEY, SORTED_PART
from aircast.sources import tables
from aircast.sources.grids import generate_grid
from aircast.sources.readings import SITE, typed_pollutant_readings
from aircast.sources.storage import materialize, new_folder, session_setting
from aircast.sources.store import read_keyed

SEED = 42
TEST_FRACTION = 0.2
FEATURE_KEY = ("parameter", "state_code", "year", "month")
POLLUTANT_SERIES = ("state_code", "parameter")
WEATHER_SERIES = ("state_code", "variable")
WEATHER_KEY = ("state_code", "variable", "year", "month")


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The state feature table, computed once and shared by every branch of a job."""
    return materialize(
        feature_rows(
            tables.read_pollutant_daily(spark, data_dir),
            tables.read_weather_daily(spark, data_dir),
            "state",
            HISTORY_YEARS,
        )
    )


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """State feature rows with a repeatable 80/20 'train'/'test' split by key and seed."""
    return ev.holdout_split(_features(spark, data_dir), FEATURE_KEY, TEST_FRACTION, SEED)


def forecast_backtest_mse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out error of the four learners per state and pollutant."""
    rows = pollutant_training_rows(holdout_split(spark, data_dir))
    return ev.backtest_mse(rows, POLLUTANT_SERIES, POLLUTANT_FEATURES, "max_value", LEARNERS)


def best_model_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """The learner with the lowest held-out error per state and pollutant, and the runner-up's error."""
    best = ev.select_best(materialize(forecast_backtest_mse(spark, data_dir)), POLLUTANT_SERIES)
    return best.select(*POLLUTANT_SERIES, "learner", "mse", "runner_up_mse")


def cross_validated_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """3-fold cross-validated error of the four learners per state and pollutant."""
    rows = pollutant_training_rows(_features(spark, data_dir))
    cv = ev.cross_validate(rows, POLLUTANT_SERIES, FEATURE_KEY, POLLUTANT_FEATURES, "max_value", LEARNERS, 3, SEED)
    return cv.select(*POLLUTANT_SERIES, "learner", "folds", "mean_mse")


def best_learner_pollutant_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """2018 pollutant forecasts per grid state with each series' best learner, refitted on all rows.

    Series without a choice use boosted trees.  The whole input is the
    feature table and the weather forecast, both computed once; each series
    is fitted once, with its own learner.
    """
    weather = tables.read_weather_daily(spark, data_dir)
    features = _features(spark, data_dir)
    grid = forecast_grid(tables.read_state_grid(spark, data_dir), "state")
    weather_pred = weather_forecast(weather_series(weather, "state", HISTORY_YEARS), grid, "state")
    scoring = materialize(pollutant_scoring_rows(grid, weather_pred, "state"))
    holdout = ev.holdout_split(features, FEATURE_KEY, TEST_FRACTION, SEED)
    scores = ev.backtest_mse(
        pollutant_training_rows(holdout), POLLUTANT_SERIES, POLLUTANT_FEATURES, "max_value", LEARNERS
    )
    choice = materialize(ev.select_best(scores, POLLUTANT_SERIES).select(*POLLUTANT_SERIES, "learner"))
    train = pollutant_training_rows(features).join(choice, list(POLLUTANT_SERIES), "left")
    train = train.withColumn("learner", F.coalesce("learner", F.lit("gbt")))
    learners = train.select(*POLLUTANT_SERIES, "learner").distinct()
    score = scoring.join(learners, list(POLLUTANT_SERIES), "inner")
    pred = fit_predict_learners(
        train.select(*POLLUTANT_SERIES, "learner", *POLLUTANT_FEATURES, "max_value"),
        score,
        POLLUTANT_SERIES,
        POLLUTANT_FEATURES,
        "max_value",
    )
    return pred.select("state_code", "parameter", "year", "month", "learner", "prediction")


def weather_backtest_mse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out error of the four learners per state and weather group (month and year features)."""
    rows = weather_series(tables.read_weather_daily(spark, data_dir), "state", HISTORY_YEARS)
    rows = materialize(rows.withColumn("label", F.col("label").cast("double")))
    split = ev.holdout_split(rows, WEATHER_KEY, TEST_FRACTION, SEED)
    return ev.backtest_mse(split, WEATHER_SERIES, WEATHER_FEATURES, "label", LEARNERS)


def time_holdout_predictions(rows: DataFrame, series, last_train_year: int = 2016, test_year: int = 2017) -> DataFrame:
    """Predictions of boosted trees trained up to ``last_train_year`` for each series' rows of ``test_year``.

    ``rows`` are feature rows without nulls; the test rows keep their own
    observed weather.
    """
    train = rows.where(F.col("year") <= last_train_year)
    test = rows.where(F.col("year") == test_year).select(*series, *POLLUTANT_FEATURES, "max_value")
    return fit_predict(train, test, list(series), POLLUTANT_FEATURES, "max_value", "gbt")


def time_holdout_backtest(rows: DataFrame, series, last_train_year: int = 2016, test_year: int = 2017) -> DataFrame:
    """Error of :func:`time_holdout_predictions`, one row per series with rows in both periods."""
    series = list(series)
    err = ev.mean_squared_error(time_holdout_predictions(rows, series, last_train_year, test_year), series, "max_value")
    counts = rows.where(F.col("year") <= last_train_year).groupBy(*series).agg(F.count(F.lit(1)).cast("int").alias("train_rows"))
    return err.join(counts, series, "inner").select(*series, "train_rows", "test_rows", "mse", "bias")


def time_holdout_pollutant_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted trees trained on 2013-2016 and scored on 2017 with its observed weather, per state and pollutant."""
    return time_holdout_backtest(pollutant_training_rows(_features(spark, data_dir)), POLLUTANT_SERIES)


def forecast_error_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of the 2017 predictions per pollutant and calendar month over all states, to see which seasons the models miss."""
    predicted = time_holdout_predictions(pollutant_training_rows(_features(spark, data_dir)), POLLUTANT_SERIES)
    error = F.col("prediction") - F.col("max_value")
    return predicted.groupBy("parameter", "month").agg(
        F.count("*").cast("int").alias("states"), F.avg("max_value").alias("mean_observed"), F.avg(error * error).alias("mse"), F.avg(error).alias("bias")
    )


def feature_selection(rows: DataFrame, series, last_train_year: int = 2016, test_year: int = 2017) -> DataFrame:
    """What each feature adds: the out-of-time error of boosted trees with all features and without each in turn.

    Every series is fitted once per feature left out, all in one job.  A
    feature is left out by making it the same in all rows, which no tree can
    split on.  ``gain`` is positive when the feature helps.
    """
    series = list(series)
    variants = rows.withColumn("feature", F.explode(F.array(*[F.lit(f) for f in ("", *POLLUTANT_FEATURES)])))
    blank = lambda f: F.when(F.col("feature") != f, F.col(f).cast("double")).otherwise(0.0)
    blanked = variants.select(*series, "feature", F.col("year").alias("_year"), "max_value", *[blank(f).alias(f) for f in POLLUTANT_FEATURES])
    train, test = blanked.where(F.col("_year") <= last_train_year).drop("_year"), blanked.where(F.col("_year") == test_year).drop("_year")
    predicted = fit_predict(train, test, [*series, "feature"], POLLUTANT_FEATURES, "max_value", "gbt")
    errors = materialize(ev.mean_squared_error(predicted, [*series, "feature"], "max_value"))
    whole = errors.where("feature = ''").select(*series, F.col("mse").alias("mse_all"))
    without = errors.where("feature <> ''").withColumnRenamed("mse", "mse_without").join(whole, series)
    return without.select(*series, "feature", "test_rows", "mse_all", "mse_without", (F.col("mse_without") - F.col("mse_all")).alias("gain"))


def feature_selection_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each input helps the pollutant models, per state and pollutant, by the 2017 error without it."""
    return feature_selection(pollutant_training_rows(_features(spark, data_dir)), POLLUTANT_SERIES)


def clean_features(pollutant_raw: DataFrame, weather_raw: DataFrame) -> DataFrame:
    """The state feature table built from each reading's latest revision, with one quantity and unit per weather group."""
    readings = latest_revisions(typed_pollutant_readings(pollutant_raw, SITE, HISTORY_YEARS), NATURAL_KEY)
    weather = comparable_weather(weather_raw, HISTORY_YEARS).withColumns(
        {"year": F.year("date_local"), "month": F.month("date_local"), "arithmetic_mean": F.col("value")}
    )
    keys = ["state_code"]
    return panel.feature_table(panel.monthly_pollutant_stats(readings, keys), panel.weather_features(weather, keys), keys)


def cleaned_readings_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2017 error of models trained on raw and on cleaned features, per state and pollutant.

    Both are judged on the months that are complete in both tables, against
    the cleaned maxima.  The cleaned feature tables are stored per pollutant.
    """
    path = new_folder(spark, "clean_features")
    with session_setting(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", SORTED_PART):
        write_feature_tables(spark, clean_features(tables.read_pollutant_daily(spark, data_dir), tables.read_weather_daily(spark, data_dir)), path)
    series, month = list(POLLUTANT_SERIES), [*POLLUTANT_SERIES, "month"]
    raw, clean = (pollutant_training_rows(df) for df in (_features(spark, data_dir), read_keyed(spark, path)))
    of_raw = time_holdout_predictions(raw, series).select(*month, F.col("prediction").alias("of_raw"))
    both = time_holdout_predictions(clean, series).join(of_raw, month)
    squared = lambda prediction: F.avg((F.col(prediction) - F.col("max_value")) * (F.col(prediction) - F.col("max_value")))
    scored = both.groupBy(*series).agg(F.count("*").cast("int").alias("test_months"), squared("of_raw").alias("mse_raw"), squared("prediction").alias("mse_clean"))
    return scored.withColumn("gain", F.col("mse_raw") - F.col("mse_clean"))


def air_quality_forecast_backtest(spark: SparkSession, data_dir: str, year: int = 2017) -> DataFrame:
    """The whole state chain as it would have run before ``year``, against the index observed then.

    All stages use the five years before ``year`` only, and the weather of
    ``year`` is forecast as well.  ``last_year_aqi`` is the observed index of
    the same month one year earlier.
    """
    pollutant, history = tables.read_pollutant_daily(spark, data_dir), (year - 5, year - 1)
    states = pollutant_readings(pollutant, "state", history).select("state_code")
    grid = materialize(generate_grid(states, ["state_code"], year))
    chain = forecast_air_quality(spark, pollutant, tables.read_weather_daily(spark, data_dir), grid, new_folder(spark, "forecast_backtest"), years=history)
    key = ["state_code", "year", "month"]
    forecast = chain["aqi"].join(chain["pollutant_forecast"], key, "left_semi").select(*key, F.col("global_aqi").alias("forecast_aqi"))
    observed = materialize(monthly_observed_aqi(pollutant_readings(pollutant, "state", (year - 1, year)), ["state_code"]).select(*key, F.col("global_aqi").alias("observed_aqi")))
    before = observed.select("state_code", (F.col("year") + 1).alias("year"), "month", F.col("observed_aqi").alias("last_year_aqi"))
    return forecast.join(observed, key).join(before, key, "left").withColumn("error", F.col("forecast_aqi") - F.col("observed_aqi"))


COUNTY_SERIES = ("state_code", "county_code", "parameter")
COUNTY_FEATURE_KEY = ("parameter", "state_code", "county_code", "year", "month")


def county_forecast_backtest_mse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out error of the four learners per county of state 6 and pollutant.

    The county feature rows are split 80/20 by key and seed, exactly as the
    state rows are, so county and state learner comparisons read alike.
    """
    rows = feature_rows(
        tables.read_pollutant_daily(spark, data_dir),
        tables.read_weather_daily(spark, data_dir),
        "county",
        HISTORY_YEARS,
        COUNTY_STATE,
    )
    split = ev.holdout_split(materialize(pollutant_training_rows(rows)), COUNTY_FEATURE_KEY, TEST_FRACTION, SEED)
    return ev.backtest_mse(split, COUNTY_SERIES, POLLUTANT_FEATURES, "max_value", LEARNERS)


def county_best_model_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """The learner with the lowest held-out error per county of state 6 and pollutant."""
    best = ev.select_best(materialize(county_forecast_backtest_mse(spark, data_dir)), COUNTY_SERIES)
    return best.select(*COUNTY_SERIES, "learner", "mse", "runner_up_mse")


def county_time_holdout_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted trees per county of state 6 and pollutant, trained on 2013-2016 and scored on 2017."""
    rows = feature_rows(
        tables.read_pollutant_daily(spark, data_dir),
        tables.read_weather_daily(spark, data_dir),
        "county",
        HISTORY_YEARS,
        COUNTY_STATE,
    )
    return time_holdout_backtest(materialize(pollutant_training_rows(rows)), COUNTY_SERIES)


def skill_vs_persistence(rows: DataFrame, series, last_train_year: int = 2016, test_year: int = 2017) -> DataFrame:
    """Out-of-time error of boosted trees against repeating the previous year's month.

    Both forecasts are scored on the same test rows: those of ``test_year``
    whose series has a row for the same month of ``last_train_year`` (the
    persistence forecast).  ``skill`` is ``model_mse / naive_mse``; below 1
    the model beats persistence.
    """
    series = list(series)
    prev = rows.where(F.col("year") == last_train_year).select(
        *series, "month", F.col("max_value").alias("naive")
    )
    test = rows.where(F.col("year") == test_year).join(prev, [*series, "month"], "inner")
    train = rows.where(F.col("year") <= last_train_year)
    pred = fit_predict(train, test.select(*series, *POLLUTANT_FEATURES, "max_value", "naive"), series,
                       POLLUTANT_FEATURES, "max_value", "gbt")
    model_err = F.col("prediction") - F.col("max_value")
    naive_err = F.col("naive") - F.col("max_value")
    return (
        pred.groupBy(*series)
        .agg(
            F.count(F.lit(1)).cast("int").alias("test_rows"),
            F.avg(model_err * model_err).alias("model_mse"),
            F.avg(naive_err * naive_err).alias("naive_mse"),
        )
        .withColumn("skill", F.when(F.col("naive_mse") > 0, F.col("model_mse") / F.col("naive_mse")))
    )


def forecast_skill_vs_persistence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state and pollutant, 2017 error of the model relative to repeating 2016's month."""
    return skill_vs_persistence(pollutant_training_rows(_features(spark, data_dir)), POLLUTANT_SERIES)


def county_weather_backtest_mse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out error of the four learners per county of state 6 and weather group."""
    rows = weather_series(tables.read_weather_daily(spark, data_dir), "county", HISTORY_YEARS, COUNTY_STATE)
    rows = materialize(rows.withColumn("label", F.col("label").cast("double")))
    key = ("state_code", "county_code", "variable", "year", "month")
    split = ev.holdout_split(rows, key, TEST_FRACTION, SEED)
    return ev.backtest_mse(split, ("state_code", "county_code", "variable"), WEATHER_FEATURES, "label", LEARNERS)


def county_best_weather_learner(spark: SparkSession, data_dir: str) -> DataFrame:
    """2018 county weather forecasts for state 6, each series with its best held-out learner.

    The learner of each county and weather group is the one with the
    lowest held-out error (ties alphabetical); it is refitted on all of the
    series' rows.  Series without a choice use boosted trees.
    """
    series_cols = ("state_code", "county_code", "variable")
    rows = weather_series(tables.read_weather_daily(spark, data_dir), "county", HISTORY_YEARS, COUNTY_STATE)
    rows = materialize(rows.withColumn("label", F.col("label").cast("double")))
    split = ev.holdout_split(rows, (*series_cols, "year", "month"), TEST_FRACTION, SEED)
    scores = ev.backtest_mse(split, series_cols, WEATHER_FEATURES, "label", LEARNERS)
    choice = materialize(ev.select_best(scores, series_cols).select(*series_cols, "learner"))
    train = rows.join(choice, list(series_cols), "left").withColumn("learner", F.coalesce("learner", F.lit("gbt")))
    grid = forecast_grid(tables.read_county_grid(spark, data_dir), "county", COUNTY_STATE)
    score = grid.select(
        "state_code", "county_code",
        F.explode(F.array(*[F.lit(v) for v in WEATHER_VARIABLES])).alias("variable"), "year", "month",
    ).join(train.select(*series_cols, "learner").distinct(), list(series_cols), "inner")
    pred = fit_predict_learners(
        train.select(*series_cols, "learner", *WEATHER_FEATURES, "label"), score, series_cols, WEATHER_FEATURES, "label"
    )
    return pred.select(*series_cols, "year", "month", "learner", "prediction")


def county_forecast_skill_vs_persistence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per county of state 6 and pollutant, 2017 error of the model relative to repeating 2016's month."""
    rows = feature_rows(
        tables.read_pollutant_daily(spark, data_dir),
        tables.read_weather_daily(spark, data_dir),
        "county",
        HISTORY_YEARS,
        COUNTY_STATE,
    )
    return skill_vs_persistence(materialize(pollutant_training_rows(rows)), COUNTY_SERIES)
