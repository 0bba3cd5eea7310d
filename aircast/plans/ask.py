"""Questions in SQL to the stage tables that a forecast chain has stored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aircast import schemas
from aircast.plans.features import _level_keys
from aircast.plans.forecast import run_state_chain
from aircast.sources.storage import is_committed, read_stored

#: Stage tables by the name a statement uses, with their declared columns where these aren't in the files.
STAGES = {
    "weather_monthly": schemas.weather_monthly_schema,
    "features": schemas.feature_schema,
    "weather_forecast": schemas.weather_forecast_schema,
    "pollutant_forecast": schemas.pollutant_forecast_schema,
    "combined": None,
    "aqi": None,
}

RISING_POLLUTANTS_SQL = """
SELECT state_code, parameter, observed, forecast, forecast - observed AS change
FROM (SELECT state_code, parameter, avg(max_value) AS observed FROM features WHERE year = 2017 GROUP BY state_code, parameter)
JOIN (SELECT state_code, parameter, avg(prediction) AS forecast FROM pollutant_forecast WHERE year = 2018 GROUP BY state_code, parameter)
USING (state_code, parameter)
"""


def ask_stage_tables(spark: SparkSession, out_dir: str, statement: str, level: str = "state") -> DataFrame:
    """The answer of one SQL query over the stage tables stored under ``out_dir``.

    The tables' names are those of STAGES.  They are known to this statement
    only and replace no view of the session.  A statement that names another
    table fails, also if the session's catalog has it, and so does anything
    but a query: nothing can be changed.
    """
    session = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if session.conf.isModifiable(name):
            session.conf.set(name, value)
    keys = _level_keys(level)
    for name, schema in STAGES.items():
        path = f"{out_dir}/{name}"
        if name == "pollutant_forecast":
            table = read_stored(session, path, schemas.with_batch(schema(keys))).drop("batch")
        elif not is_committed(spark, path):
            continue
        else:
            table = read_stored(session, path, schema(keys)) if schema else session.read.parquet(path)
        table.createOrReplaceTempView(name)
    # As a subquery, a statement that writes or defines something doesn't parse.
    answer = session.sql(f"SELECT * FROM (\n{statement.strip().rstrip(';')}\n)")
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(out_dir).toUri().getPath()
    if others := [f for f in answer.inputFiles() if f"{folder}/" not in f]:
        raise ValueError(f"the statement reads tables that are no stage tables, such as {others[0]}")
    return answer


def stage_tables_sql(spark: SparkSession, data_dir: str, statement: str = RISING_POLLUTANTS_SQL) -> DataFrame:
    """Run the state chain and put a question to its tables, here which pollutants are forecast to rise in which states."""
    return ask_stage_tables(spark, run_state_chain(spark, data_dir), statement)
