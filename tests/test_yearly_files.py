"""Feature tables from yearly files whose columns differ in order, and files that lack one."""

from __future__ import annotations

import csv
import random

import pytest

from aircast.plans import features
from aircast.sources import files
from aircast.sources.readings import typed_weather_readings
from aircast.sources.tables import MissingColumnsError
from tests.oracle import assert_same_rows, duckdb_frame

HEADERS = {name: header for header, name in files.DAILY_FILE_COLUMNS}


def write_yearly_files(spark, data_dir: str, root: str) -> None:
    """Every reading in its yearly file, each file with its columns in an order of its own."""
    rng = random.Random(1)
    for table, group in (("pollutant_daily", "parameter_code"), ("weather_daily", "variable")):
        df = spark.read.parquet(f"{data_dir}/{table}.parquet").toPandas()
        for (name, year), rows in df.groupby([df[group], df.date_local.str[:4]]):
            columns = [c for c in df.columns if c not in ("parameter_code", "variable")]
            rng.shuffle(columns)
            # An invented site name with all that could shift a column.
            note = 'He said "a, b"\nand\r\n"", left'
            with open(f"{root}/daily_{name}_{year}.csv", "w", newline="") as f:
                out = csv.writer(f)
                out.writerow([HEADERS[c] for c in columns] + ["Notes, free", "Notes, free"])
                for row in rows[columns].astype(object).where(rows[columns].notna(), "").values.tolist():
                    out.writerow([*row, note, ""])


def test_features_equal_those_of_the_stored_tables(spark, sf0001, scratch):
    write_yearly_files(spark, sf0001, scratch)
    assert_same_rows(features.features_from_yearly_files(spark, scratch), duckdb_frame(sf0001, features.STATE_FEATURE_TABLES_SQL))


def test_empty_fields_are_null_and_missing_years_have_no_rows(spark, scratch):
    with open(f"{scratch}/daily_TEMP_2015.csv", "w") as f:
        f.write("Arithmetic Mean,State Code,County Code,Date Local\n,06,037,2015-06-02\n50.5,06,,2015-06-03\n")
    rows = files.read_weather_readings(spark, scratch, ["TEMP", "WIND"], [2014, 2015])
    assert [(r.variable, r.state_code, r.county_code, r.arithmetic_mean) for r in typed_weather_readings(rows).collect()] == [("TEMP", 6, 37, None), ("TEMP", 6, None, 50.5)]


def test_a_file_without_a_needed_column_fails(spark, scratch):
    for year, header in ((2014, "State Code,County Code,Date Local,Arithmetic Mean"), (2015, "State Code,County Code,Arithmetic Mean")):
        with open(f"{scratch}/daily_TEMP_{year}.csv", "w") as f:
            f.write(f"{header}\n")
    with pytest.raises(MissingColumnsError, match="2015.*Date Local"):
        files.read_weather_readings(spark, scratch, ["TEMP"], [2014, 2015])
