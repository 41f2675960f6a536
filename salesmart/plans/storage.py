"""Where jobs write, and how a table is written and published.

Jobs write under a shared lake folder. It is read from the session: the
``salesmart.lake.root`` setting if present, else ``spark.checkpoint.dir``
(the cluster's shared folder), else the SQL warehouse folder. Nothing is ever
written to a machine-local temporary folder.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession

from salesmart import __version__
from pyspark.sql import functions as F

LAKE_ROOT_SETTING = "salesmart.lake.root"


def lake_root(spark: SparkSession) -> str:
    for key in (LAKE_ROOT_SETTING, "spark.checkpoint.dir"):
        value = spark.conf.get(key, None)
        if value:
            return value.rstrip("/")
    try:
        checkpoint = spark.sparkContext.getCheckpointDir()
    except Exception:
        checkpoint = None
    if checkpoint:
        return checkpoint.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def job_dir(spark: SparkSession, job: str) -> str:
    """The lake folder of one job's tables."""
    return f"{lake_root(spark)}/salesmart/{job}"


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a job, so that tables of earlier runs stay readable."""
    return f"{job_dir(spark, job)}/run-{uuid.uuid4().hex}"


def existing(spark: SparkSession, pattern: str) -> list[str]:
    """Files and folders that match a path pattern, in the file system that the path names."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return [f.getPath().toString() for f in found or []]


def make_folder(spark: SparkSession, folder: str) -> None:
    """Makes an empty folder if there is none."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(path)


def input_key(path: str) -> str:
    """A short stable key of an input folder and this library version.

    It keeps per-input state (stream checkpoints, tables they feed) apart, and
    a new version of the rules starts from fresh state.
    """
    text = f"{path.rstrip('/')}|{__version__}"
    return hashlib.sha1(text.encode("utf-8")).hexdigest()[:12]


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> int:
    """Replaces the Parquet table at ``path`` and returns its row count.

    The count is observed during the write itself (no second pass over the data).
    """
    obs = Observation("rows")
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    writer = observed.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return int(obs.get["rows"])


def spread_narrow(df: DataFrame) -> DataFrame:
    """Spreads ``df`` over the cluster's cores when it has fewer partitions.

    A raw delivery can arrive as a single unsplittable file (one Parquet row
    group); writing it from one task leaves every other core idle and yields
    one file that every later scan reads in one task again. A wide input (the
    normal case on a large feed) is returned as is, with no extra shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def publish(spark: SparkSession, name: str, path: str, family: str | None = None) -> None:
    """Points the catalog table ``name`` at the Parquet folder ``path``.

    Jobs whose tables differ from those of the full refresh name their ``family``: a database of its own.
    A table of that name with the same columns is moved there in one step. One
    with other columns is dropped first; it is external, so its data stay.
    """
    if family:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {family}")
        name = f"{family}.{name}"
    if spark.catalog.tableExists(name) and spark.table(name).schema == spark.read.parquet(path).schema:
        location = path.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
        spark.catalog.refreshTable(name)
        return
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(name, path=path, source="parquet")


def written_tables(spark: SparkSession, counts: list[tuple[str, int]]) -> DataFrame:
    """The (table, rows) summary a writing job returns (one row per table)."""
    return spark.createDataFrame(counts, "table string, rows bigint")
