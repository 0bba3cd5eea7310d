"""Keyed tables that are whole at any moment: immutable row folders and one small file per version.

A table's folder holds one ``_write=`` folder for each write.  None of them
is ever changed.  ``_versions`` has a file for each version of the table,
which lists the partitions that make it up: base rows, and the changes
written since.  A write first stores its rows and then adds the file of the
new version, whose rename is the one step that switches readers over.  A
stop before it leaves the old version in force, and what was written is
ignored.  Folders that the newest version doesn't list can be deleted once
nobody reads older ones.

A table has one writer at a time.  Of two that start from the same version
the later one fails.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aircast.sources.sinks import matching, write_partitioned

#: Writes kept as changes before they are merged into the partitions that they touch.
MOST_CHANGES = 8

_WRITE, _DELETED = "_write", "_deleted"


def _file_system(spark: SparkSession, path: str):
    """Hadoop's file system for ``path``, and the path as it takes it."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place


def current_version(spark: SparkSession, path: str) -> dict | None:
    """What the newest version of the table at ``path`` consists of, or None if there is no table."""
    files, folder = _file_system(spark, f"{path}/_versions")
    if not files.exists(folder):
        return None
    names = sorted(n for f in files.listStatus(folder) if (n := f.getPath().getName()).endswith(".json") and n[0] != ".")
    if not names:
        return None
    stream = files.open(_file_system(spark, f"{path}/_versions/{names[-1]}")[1])
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def _switch(spark: SparkSession, path: str, version: dict) -> None:
    """Put a version in force."""
    files, draft = _file_system(spark, f"{path}/_versions/.{uuid.uuid4().hex}.json")
    _, place = _file_system(spark, f"{path}/_versions/{version['number']:010d}.json")
    out = files.create(draft, False)
    out.write(bytearray(json.dumps(version).encode()))
    out.close()
    if files.exists(place) or not files.rename(draft, place):
        raise RuntimeError(f"version {version['number']} of {path} was written by another job")


def _write(df: DataFrame, path: str, version: dict) -> list[str]:
    """Store rows in a new folder and return its partitions."""
    folder = f"{_WRITE}={version['number']:010d}-{uuid.uuid4().hex[:8]}"
    write_partitioned(df, f"{path}/{folder}", version["partition_by"])
    files, pattern = _file_system(df.sparkSession, f"{path}/{folder}" + "/*=*" * len(version["partition_by"]))
    found = [f.getPath().toString() for f in files.globStatus(pattern) or ()]
    return sorted(p[p.rindex(folder) :] for p in found)


def _read(spark: SparkSession, path: str, partitions: list[str], schema: T.StructType) -> DataFrame:
    schema = T.StructType([*schema.fields, T.StructField(_WRITE, T.StringType())])
    if not partitions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(*[f"{path}/{p}" for p in partitions])


def _rows(spark: SparkSession, path: str, version: dict) -> DataFrame:
    """Base rows that no change replaces, and each changed key's newest row."""
    schema, key = T.StructType.fromJson(version["schema"]), version["key"]
    base = _read(spark, path, version["base"], schema).select(*schema.fieldNames())
    if not version["changes"]:
        return base
    changes = _read(spark, path, version["changes"], schema.add(_DELETED, "boolean"))
    newest = Window.partitionBy(*key).orderBy(F.desc(_WRITE), _DELETED)
    latest = changes.withColumn("_rank", F.row_number().over(newest)).where("_rank = 1")
    return matching(base, latest, key, "left_anti").unionByName(latest.where(~F.col(_DELETED)).select(*base.columns))


def read_keyed(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest version of a keyed table, or None when nothing has been written there.

    The result stays as it is when the table changes afterwards.
    """
    version = current_version(spark, path)
    return None if version is None else _rows(spark, path, version)


def upsert_by_key(
    spark: SparkSession,
    path: str,
    updates: DataFrame,
    key: Sequence[str],
    partition_by: Sequence[str],
    delete_keys: DataFrame | None = None,
) -> None:
    """Merge ``updates`` into the table at ``path``: rows of equal key are replaced.

    ``updates`` has one row per key and is read once.  Null key parts equal
    each other, and rows of equal key lie in one partition.  ``delete_keys``
    (key and partition columns) removes rows that the updates don't replace.

    Only the updates are written; readers merge them.  After MOST_CHANGES
    writes the partitions that these touch are written anew, the others never.
    """
    version = current_version(spark, path)
    if version is None:
        version = {"number": 1, "key": list(key), "partition_by": list(partition_by), "schema": json.loads(updates.schema.json()), "changes": []}
        _switch(spark, path, version | {"base": _write(updates, path, version)})
        return
    version["number"] += 1
    names = T.StructType.fromJson(version["schema"]).fieldNames()
    changes = updates.select(*names).withColumn(_DELETED, F.lit(False))
    if delete_keys is not None:
        gone = delete_keys.select(*dict.fromkeys([*key, *partition_by])).withColumn(_DELETED, F.lit(True))
        changes = changes.unionByName(gone, allowMissingColumns=True)
    version["changes"] += _write(changes, path, version)
    _switch(spark, path, version)
    if len({p.split("/")[0] for p in version["changes"]}) >= MOST_CHANGES:
        compact(spark, path)


def compact(spark: SparkSession, path: str) -> None:
    """Merge all changes into the base rows of the partitions that they touch."""
    version = current_version(spark, path)
    if version is None or not version["changes"]:
        return
    partition = lambda p: p.split("/", 1)[1]
    touched = {partition(p) for p in version["changes"]}
    merged = _rows(spark, path, version | {"base": [p for p in version["base"] if partition(p) in touched]})
    version["number"] += 1
    base = [p for p in version["base"] if partition(p) not in touched] + _write(merged, path, version)
    _switch(spark, path, version | {"base": base, "changes": []})
