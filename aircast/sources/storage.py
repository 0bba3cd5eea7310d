"""Where jobs keep their outputs, and reading back what may not exist yet."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder: ``spark.checkpoint.dir``.

    Jobs that need scratch or stage storage and get no explicit path keep it
    there, so every executor and a restarted driver see the same files.
    Only a local-mode session without the setting gets a folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("no output path given and spark.checkpoint.dir is not set")
        # A single-machine session without a checkpoint folder: the machine's
        # own disk is the shared storage, so a fresh folder there will do.
        import tempfile

        root = tempfile.mkdtemp(prefix="aircast-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder under the shared root."""
    return f"{shared_root(spark)}/aircast/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Give a session setting a value for the jobs run inside the block, then put the earlier one back.

    Only for settings that change how a job runs and never its result: other
    jobs of the session that run meanwhile see the value too.
    """
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def read_if_exists(spark: SparkSession, path: str, schema: StructType | None = None, fmt: str = "parquet") -> DataFrame | None:
    """The table at ``path``, or None when nothing has been written there."""
    if not path_exists(spark, path):
        return None
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    try:
        df = reader.load(path)
        if schema is None:
            df.schema  # resolves the file listing now
        return df
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the file system Spark itself writes to.

    A metadata call through the session's Hadoop configuration; no Spark job
    runs, and it works for any scheme Spark can write (local, HDFS, object
    stores).
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, such as a table in many part files."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(hpath).isDirectory())


def is_committed(spark: SparkSession, path: str) -> bool:
    """True when a complete write has been committed at ``path``.

    Spark's file committer creates ``_SUCCESS`` only after every task's
    output is in place, so a folder left by a stopped job does not count.
    """
    return path_exists(spark, f"{path}/_SUCCESS")


def read_stored(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A stored (possibly partitioned) Parquet table in the declared column order.

    Partition folder values take the declared types, and the columns come
    back in schema order rather than with partition columns last.
    """
    return spark.read.schema(schema).parquet(path).select(*[f.name for f in schema.fields])


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage.

    For inputs that several branches of a job reuse (train and test sides,
    one branch per learner): each branch then reads the stored rows instead
    of rescanning and re-aggregating the raw readings.  A reliable
    checkpoint survives the loss of the executors that computed it.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)
