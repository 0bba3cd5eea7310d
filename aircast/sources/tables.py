"""Reading stored tables by name, with column checks before any data is read."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

# Raw columns each job family relies on.  Checking them against the file
# footer (metadata only) fails a job before it scans any data.
POLLUTANT_RAW_COLUMNS: tuple[str, ...] = (
    "state_code",
    "county_code",
    "site_num",
    "parameter_code",
    "poc",
    "sample_duration",
    "date_local",
    "event_type",
    "observation_count",
    "observation_percent",
    "arithmetic_mean",
    "first_max_value",
    "first_max_hour",
    "date_of_last_change",
)
WEATHER_RAW_COLUMNS: tuple[str, ...] = (
    "state_code",
    "county_code",
    "site_num",
    "parameter_code",
    "variable",
    "units_of_measure",
    "date_local",
    "arithmetic_mean",
    "date_of_last_change",
)
REPORTED_AQI_COLUMNS: tuple[str, ...] = (
    "state_code",
    "county_code",
    "date_local",
    "aqi",
    "defining_parameter",
)
STATE_GRID_COLUMNS: tuple[str, ...] = ("state_code", "month", "year")
COUNTY_GRID_COLUMNS: tuple[str, ...] = ("state_code", "county_code", "month", "year")


class MissingColumnsError(ValueError):
    """A table lacks columns that a job binds by name."""


def require_columns(df: DataFrame, columns: Iterable[str], what: str = "table") -> DataFrame:
    """Return ``df`` unchanged if it has every column, else raise.

    Only the schema is consulted, so for file sources this reads footers,
    never rows.
    """
    have = set(df.columns)
    missing = [c for c in columns if c not in have]
    if missing:
        raise MissingColumnsError(f"{what} lacks column(s) {missing}; has {sorted(have)}")
    return df


def table_path(root: str, name: str, fmt: str = "parquet") -> str:
    root = root.rstrip("/")
    return f"{root}/{name}.{fmt}" if fmt == "parquet" else f"{root}/{name}"


def read_table(
    spark: SparkSession,
    root: str,
    name: str,
    fmt: str = "parquet",
    columns: Sequence[str] | None = None,
    **options: str,
) -> DataFrame:
    """Read table ``name`` under ``root`` from any Spark data source.

    Parquet tables live in ``<root>/<name>.parquet``; other formats in
    ``<root>/<name>``.  When ``columns`` is given they are checked by name.
    """
    reader = spark.read.format(fmt).options(**options)
    df = reader.load(table_path(root, name, fmt))
    if columns is not None:
        require_columns(df, columns, name)
    return df


def read_pollutant_daily(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "pollutant_daily", columns=POLLUTANT_RAW_COLUMNS)


def read_weather_daily(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "weather_daily", columns=WEATHER_RAW_COLUMNS)


def read_county_daily_aqi(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "county_daily_aqi", columns=REPORTED_AQI_COLUMNS)


def read_state_grid(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "state_grid", columns=STATE_GRID_COLUMNS)


def read_county_grid(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "county_grid", columns=COUNTY_GRID_COLUMNS)
