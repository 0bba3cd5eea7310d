"""Export and hand-over jobs: text exports and named stage tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from aircast.plans.features import FEATURE_MEASURES, HISTORY_YEARS, feature_rows
from aircast.schemas import feature_schema
from aircast.sources import tables
from aircast.sources.sinks import export_csv_by_key, read_csv_by_key, read_stage_table, write_stage_table
from aircast.sources.storage import new_folder

EXPORT_COLUMNS = ("state_code", "month", "year", *FEATURE_MEASURES)


def export_schema() -> T.StructType:
    """File columns in export order, then the folder key ``parameter``."""
    declared = {f.name: f for f in feature_schema(("state_code",)).fields}
    return T.StructType([declared[c] for c in EXPORT_COLUMNS] + [declared["parameter"]])


def export_feature_tables(features: DataFrame, path: str, overwrite: bool = False) -> None:
    """Headed CSV, one folder per pollutant, rows ordered by state, year and month."""
    export_csv_by_key(features, path, "parameter", EXPORT_COLUMNS, ["state_code", "year", "month"], overwrite)


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_rows(
        tables.read_pollutant_daily(spark, data_dir), tables.read_weather_daily(spark, data_dir), "state", HISTORY_YEARS
    )


def export_feature_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the state feature tables as headed CSV per pollutant and read the files back."""
    path = new_folder(spark, "feature_csv")
    export_feature_tables(_features(spark, data_dir), path)
    back = read_csv_by_key(spark, path, export_schema())
    return back.select(*feature_schema(("state_code",)).fieldNames())


def stage_table_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the state feature table as a named table and read it back by name and declared schema."""
    schema = feature_schema(("state_code",))
    path = new_folder(spark, "stage_features")
    name = "aircast_state_features_" + path.rsplit("-", 1)[-1]
    write_stage_table(_features(spark, data_dir), name, path, schema)
    return read_stage_table(spark, name, schema, path)

