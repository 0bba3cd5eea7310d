"""Sinks: per-series folders, shards, text exports and named stage tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aircast.sources.storage import path_exists
from aircast.sources.tables import MissingColumnsError


def write_partitioned(
    df: DataFrame,
    path: str,
    by: Sequence[str],
    replace_partitions: bool = True,
    rebalance: bool = True,
    replace_all: bool = False,
) -> None:
    """Write ``df`` partitioned by ``by``.

    With ``replace_partitions`` only the partitions present in ``df`` are
    replaced (dynamic partition overwrite); every other partition stays as it
    is, so rerunning one pollutant rewrites only that pollutant.  The first
    write to a path is a plain write, whose commit leaves the ``_SUCCESS``
    marker that :func:`aircast.sources.storage.is_committed` looks for.

    With ``replace_all`` the write takes the place of everything at the path,
    such as what a stopped run left there, and leaves the marker too.

    With ``rebalance`` rows are rebalanced by the partition columns first, so
    each folder gets a few files sized by adaptive execution instead of one
    file per task; the rebalance splits a partition value that holds a large
    share of the rows across several tasks.  Small outputs, such as model
    forecasts with a few rows per region, skip that extra shuffle.
    """
    writer = (df.hint("rebalance", *by) if rebalance else df).write.partitionBy(*by)
    if replace_all:
        writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)
    elif not replace_partitions:
        writer.mode("errorifexists").parquet(path)
    elif path_exists(df.sparkSession, path):
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)
    else:
        writer.mode("overwrite").parquet(path)


def matching(df: DataFrame, keys: DataFrame, columns: Sequence[str], how: str) -> DataFrame:
    """Rows of ``df`` whose ``columns`` are (``left_semi``) or aren't (``left_anti``) in ``keys``; null equals null."""
    wanted = keys.select(*[F.col(c).alias(f"_key_{c}") for c in columns]).distinct()
    same = [df[c].eqNullSafe(wanted[f"_key_{c}"]) for c in columns]
    return df.join(wanted, reduce(and_, same), how)


def export_csv_by_key(
    df: DataFrame,
    path: str,
    key: str,
    columns: Sequence[str],
    sort_by: Sequence[str],
    overwrite: bool = False,
) -> None:
    """Headed comma-separated text, one folder per ``key`` value, rows sorted.

    A global sort by ``key, *sort_by`` ahead of the partitioned write keeps
    each folder's part files in order (the writer's own per-task sort on
    ``key`` is satisfied by it, so no second sort runs).  An existing path
    fails the write unless ``overwrite`` is requested.
    """
    out = df.select(key, *columns).orderBy(key, *sort_by)
    out.write.partitionBy(key).mode("overwrite" if overwrite else "errorifexists").option("header", "true").csv(path)


def read_csv_by_key(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an :func:`export_csv_by_key` folder back with its header and types.

    ``schema`` lists the file columns followed by the folder key column.
    """
    return spark.read.schema(schema).option("header", "true").option("enforceSchema", "false").csv(path)


def write_shards(df: DataFrame, path: str, series_col: str, region_col: str, batch_size: int) -> None:
    """Write rows in numbered shards: per series, consecutive batches of regions.

    Regions are numbered in ascending order within each series; shard ``n``
    holds regions ``(n-1)*batch_size+1 .. n*batch_size``.  The numbering runs
    on the distinct (series, region) pairs, not on the rows.
    """
    from pyspark.sql import Window

    pairs = df.select(series_col, region_col).distinct()
    w = Window.partitionBy(series_col).orderBy(region_col)
    numbered = pairs.withColumn(
        "shard", (F.floor((F.dense_rank().over(w) - 1) / F.lit(batch_size)) + 1).cast("int")
    )
    df.join(numbered, [series_col, region_col], "inner").write.partitionBy(series_col, "shard").mode(
        "errorifexists"
    ).parquet(path)


def gather_shards(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read every shard under ``path`` in one pass, whichever shards exist.

    Partition discovery lists the folders that are there, so missing shards
    need no list.  ``schema`` includes the series partition column.
    """
    fields = schema.fields + [T.StructField("shard", T.IntegerType())]
    return spark.read.schema(T.StructType(fields)).parquet(path).drop("shard")


def write_stage_table(df: DataFrame, name: str, path: str, schema: T.StructType) -> None:
    """Store a stage's output as catalog table ``name`` at ``path``.

    The rows are written with their declared column names and types; the
    catalog entry points at the files, so a later session can register the
    same location again.
    """
    out = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    out.write.mode("overwrite").format("parquet").option("path", path).saveAsTable(name)


def read_stage_table(spark: SparkSession, name: str, schema: T.StructType, path: str | None = None) -> DataFrame:
    """Read a stage table by name, binding columns by name to ``schema``.

    Column order in storage does not matter; a missing column or a column
    of another type is an error, never a column of nulls.  When the name is
    not in this session's catalog and ``path`` is given, the location is
    registered under the name first.
    """
    if not spark.catalog.tableExists(name):
        if path is None:
            raise MissingColumnsError(f"table {name} is not registered and no location was given")
        spark.catalog.createTable(name, path=path, source="parquet")
    stored = spark.table(name)
    have = {f.name: f.dataType for f in stored.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in have]
    if missing:
        raise MissingColumnsError(f"table {name} lacks column(s) {missing}")
    wrong = [f.name for f in schema.fields if have[f.name] != f.dataType]
    if wrong:
        raise MissingColumnsError(f"table {name} stores column(s) {wrong} with another type")
    return stored.select(*[f.name for f in schema.fields])
