"""The agency's yearly daily-summary files, stage CSVs and grids.

Yearly files are named ``daily_<code>_<year>.csv`` (pollutants) or
``daily_<GROUP>_<year>.csv`` (weather: WIND, TEMP, RH_DP, PRESS) and carry a
header line.  Reading them yields the same columns as the stored
``pollutant_daily`` and ``weather_daily`` tables, so every job runs on
either source.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aircast.sources.storage import path_exists
from aircast.sources.tables import MissingColumnsError

# Header of the agency's daily summary files, in file order, with the
# column name each becomes.
DAILY_FILE_COLUMNS: tuple[tuple[str, str], ...] = (
    ("State Code", "state_code"),
    ("County Code", "county_code"),
    ("Site Num", "site_num"),
    ("Parameter Code", "parameter_code"),
    ("POC", "poc"),
    ("Latitude", "latitude"),
    ("Longitude", "longitude"),
    ("Datum", "datum"),
    ("Parameter Name", "parameter_name"),
    ("Sample Duration", "sample_duration"),
    ("Pollutant Standard", "pollutant_standard"),
    ("Date Local", "date_local"),
    ("Units of Measure", "units_of_measure"),
    ("Event Type", "event_type"),
    ("Observation Count", "observation_count"),
    ("Observation Percent", "observation_percent"),
    ("Arithmetic Mean", "arithmetic_mean"),
    ("1st Max Value", "first_max_value"),
    ("1st Max Hour", "first_max_hour"),
    ("AQI", "aqi"),
    ("Method Code", "method_code"),
    ("Method Name", "method_name"),
    ("Local Site Name", "local_site_name"),
    ("Address", "address"),
    ("State Name", "state_name"),
    ("County Name", "county_name"),
    ("City Name", "city_name"),
    ("CBSA Name", "cbsa_name"),
    ("Date of Last Change", "date_of_last_change"),
)

# Types of the columns once read; everything else stays text.
_TYPES = {
    "poc": T.IntegerType(),
    "latitude": T.DoubleType(),
    "longitude": T.DoubleType(),
    "observation_count": T.DoubleType(),
    "observation_percent": T.DoubleType(),
    "arithmetic_mean": T.DoubleType(),
    "first_max_value": T.DoubleType(),
    "first_max_hour": T.DoubleType(),
    "aqi": T.IntegerType(),
    "date_of_last_change": T.DateType(),
}

# Headers that a file must have; columns under other headers may be absent.
POLLUTANT_HEADERS = ("State Code", "County Code", "Date Local", "Observation Count", "Observation Percent",
                     "Arithmetic Mean", "1st Max Value", "1st Max Hour")
WEATHER_HEADERS = ("State Code", "County Code", "Date Local", "Arithmetic Mean")

# Text values may hold commas, line breaks and doubled quotes.
_CSV = {"header": "true", "multiLine": "true", "escape": '"'}


def yearly_files(spark: SparkSession, root: str, groups: Iterable[str], years: Iterable[int]) -> list[str]:
    """Paths of the groups' files that exist; a group without a file for some year has no rows then."""
    paths = [f"{root.rstrip('/')}/daily_{g}_{y}.csv" for g in groups for y in years]
    return [p for p in paths if path_exists(spark, p)]


def read_yearly_files(spark: SparkSession, paths: Sequence[str], required: Sequence[str]) -> DataFrame:
    """Read yearly files, binding each one's columns by its own header.

    The header of every file is read first, and one that lacks a required
    column fails the job before any row is read.  Files with the same header
    then share one scan, however many there are.  Numbers are typed with
    ``try_cast``, so a malformed one becomes null; codes stay text.  ``group``
    is the code or weather group that the file's name gives.

    A value may span lines, so each file (or each part, where a file is a
    folder of parts) is parsed by one task.
    """
    def header(path: str) -> tuple[str, ...]:
        return tuple(name.strip() for name in spark.read.options(**_CSV).csv(path).columns)

    by_header: dict[tuple[str, ...], list[str]] = defaultdict(list)
    with ThreadPoolExecutor(max_workers=8) as pool:
        for path, names in zip(paths, pool.map(header, paths)):
            if missing := [h for h in required if h not in names]:
                raise MissingColumnsError(f"{path} lacks column(s) {missing}")
            by_header[names].append(path)

    def scan(names: tuple[str, ...], own: list[str]) -> DataFrame:
        places = {name: f"_{i}" for i, name in reversed(list(enumerate(names)))}
        schema = T.StructType([T.StructField(f"_{i}", T.StringType()) for i in range(len(names))])
        columns = []
        for head, name in DAILY_FILE_COLUMNS:
            value = F.col(places[head]) if head in places else F.lit(None).cast("string")
            columns.append(value.try_cast(_TYPES.get(name, T.StringType())).alias(name))
        group = F.regexp_extract(F.col("_metadata.file_path"), r"daily_([^/]+)_[0-9]{4}\.csv", 1)
        return spark.read.schema(schema).options(**_CSV).csv(own).select(*columns, group.alias("group"))

    if not by_header:
        raise FileNotFoundError("none of the yearly files exists")
    return reduce(DataFrame.unionByName, [scan(names, own) for names, own in by_header.items()])


def read_pollutant_readings(spark: SparkSession, root: str, codes: Iterable[str], years: Iterable[int]) -> DataFrame:
    """Yearly pollutant files of the given codes and years, as the ``pollutant_daily`` columns."""
    rows = read_yearly_files(spark, yearly_files(spark, root, codes, years), POLLUTANT_HEADERS)
    return rows.withColumn("parameter_code", F.col("group")).drop("group")


def read_weather_readings(spark: SparkSession, root: str, variables: Iterable[str], years: Iterable[int]) -> DataFrame:
    """Yearly weather files of the given groups and years, with the group as ``variable``."""
    rows = read_yearly_files(spark, yearly_files(spark, root, variables, years), WEATHER_HEADERS)
    return rows.withColumnRenamed("group", "variable").drop("pollutant_standard", "event_type", "aqi", "method_code", "address", "city_name", "cbsa_name")


def read_forecast_grid(
    spark: SparkSession, path: str, keys: Sequence[str] = ("state_code",), header: bool = True
) -> DataFrame:
    """Read region-months to forecast from CSV, with or without a header line.

    Columns ``*keys, month, year`` as integers; rows with a missing value
    (such as a header line read as data) are dropped.
    """
    schema = T.StructType([T.StructField(c, T.IntegerType()) for c in (*keys, "month", "year")])
    df = spark.read.schema(schema).option("header", str(header).lower()).option("mode", "PERMISSIVE").csv(path)
    return df.dropna()


def read_stage_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an earlier stage's headed CSV output with its declared schema, binding by header name."""
    return spark.read.schema(schema).option("header", "true").option("enforceSchema", "false").csv(path)


def write_csv(df: DataFrame, path: str, single_file: bool = False, overwrite: bool = False) -> None:
    """Write headed CSV.  ``single_file`` funnels the rows through one task, so use
    it only for small outputs; an existing path fails unless ``overwrite``."""
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite" if overwrite else "errorifexists").option("header", "true").csv(path)
