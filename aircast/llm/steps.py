"""Running numpy code over Spark partitions, and tables between the steps of a job."""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aircast.llm.wordscan import SLICE_BYTES, slices
from aircast.session import ship_package
from aircast.sources.storage import new_folder


def map_slices(df: DataFrame, function: Callable[[pa.RecordBatch], dict], schema: str, column: str = "text", size: int = SLICE_BYTES) -> DataFrame:
    """Apply ``function`` to slices of about ``size`` bytes of ``column``; it returns arrays by column name."""
    ship_package(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, column, size):
                yield pa.RecordBatch.from_pydict(function(part))

    return df.mapInArrow(run, schema)


def free_finished_steps(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of tables no longer in use now, not at its next periodic clean-up."""
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def store(df: DataFrame, name: str) -> DataFrame:
    """Write a step's rows to the cluster's shared folder and read them from there.

    Later steps no longer depend on the executors that made the rows.  Shuffle
    files of the steps before are freed first, so that those of two steps
    don't take up disk together.
    """
    spark = df.sparkSession
    free_finished_steps(spark)
    path = new_folder(spark, name)
    schema = df.schema
    df.write.parquet(path)
    del df
    free_finished_steps(spark)
    return spark.read.schema(schema).parquet(path)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, with ``value`` computed once per row however often the body uses it."""
    return F.transform(F.array(value), body)[0]
