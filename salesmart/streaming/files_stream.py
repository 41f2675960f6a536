"""Landed CSV files picked up as they arrive, appended to bronze once each.

The file stream source records every processed file in its checkpoint, so a
file is processed once, also across a stop and restart. Each micro-batch is
parsed with the same header binding and quarantine rules as the batch reader,
and written to a ``batch_id=<n>`` partition of bronze and of the quarantine
with dynamic partition overwrite: a replayed micro-batch replaces its own
output instead of adding to it.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from salesmart.operators import csv_records
from salesmart.plans.files import FILE_ORDER, clean_records
from salesmart.plans.storage import input_key, job_dir
from salesmart.schemas import RAW_COLUMNS
from salesmart.sources.landing import file_columns, number_lines, relative_name
from salesmart.streaming.common import append_batch, run_available_now, started
from salesmart.streaming.orders import follow_table, kpi_table, start_kpis, start_silver


#: Bytes of landed text that one micro-batch takes in, if its number of files is not given.
BATCH_SIZE = 1 << 30


def _ingest_batch(landing_dir: str, bronze_dir: str, quarantine_dir: str):
    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            numbered = number_lines(batch.withColumn("_seq", F.monotonically_increasing_id())).select(
                relative_name(F.col("_path"), landing_dir).alias("file_name"), "line_no", "line"
            )
            records, quarantine = csv_records.split_records(numbered)
            stamped = records.withColumn("ingestion_ts", F.current_timestamp())
            append_batch(stamped, bronze_dir, batch_id)
            append_batch(quarantine, quarantine_dir, batch_id)
        finally:
            batch.unpersist()

    return process


def start_csv_stream(
    spark: SparkSession,
    landing_dir: str,
    bronze_dir: str,
    quarantine_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
):
    """Starts the stream that watches ``landing_dir`` for new CSV files.

    Files are taken oldest first. A micro-batch takes ``BATCH_SIZE`` bytes of text, or
    ``files_per_batch`` files at most if that is given. The size bounds its work as well,
    and many small files do not make many micro-batches, each of which has a fixed cost.
    """
    limit = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {"maxBytesPerTrigger": BATCH_SIZE}
    source = (
        spark.readStream.format("text")
        .option("lineSep", "\n")
        .option("recursiveFileLookup", "true")
        .options(**limit)
        .load(landing_dir)
    )
    writer = (
        file_columns(source)
        .writeStream.foreachBatch(
            _ingest_batch(landing_dir, bronze_dir, quarantine_dir)
        )
    )
    return started(writer, checkpoint_dir, available_now)


def csv_stream_ingest(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Runs the pickup until every landed file is processed; returns bronze."""
    root = f"{job_dir(spark, 'files_stream')}/{input_key(landing_dir)}"
    bronze_dir, quarantine_dir = f"{root}/retail_sales", f"{root}/retail_sales_quarantine"
    run_available_now(start_csv_stream(spark, landing_dir, bronze_dir, quarantine_dir, f"{root}/_checkpoint"))
    return spark.read.parquet(bronze_dir).drop("batch_id")


#: Landed records in bronze.
RECORD_SCHEMA = StructType([StructField("file_name", StringType()), StructField("line_no", LongType()), *[StructField(c, StringType()) for c in RAW_COLUMNS],
                            StructField("ingestion_ts", TimestampType())])


class FileStreams:
    """Bronze, silver and the KPI table under ``root``, kept current with the CSV files that land in ``landing_dir``."""

    def __init__(self, spark: SparkSession, landing_dir: str, root: str):
        self.spark, self.landing_dir, self.root = spark, landing_dir, root
        self.bronze, self.silver, self.kpis = f"{root}/retail_sales", f"{root}/silver_sales", f"{root}/kpi_dashboard"

    def start_all(self, files_per_batch: int | None = None, available_now: bool = True) -> Iterator[StreamingQuery]:
        """Starts files to bronze, bronze to silver and silver to KPIs, one after another as the caller asks for them."""
        checkpoint = lambda name: f"{self.root}/_checkpoint/{name}"
        yield start_csv_stream(self.spark, self.landing_dir, self.bronze, f"{self.bronze}_quarantine", checkpoint("bronze"), files_per_batch, available_now)
        records = follow_table(self.spark, self.bronze, RECORD_SCHEMA)
        yield start_silver(records, clean_records, FILE_ORDER, self.silver, checkpoint("silver"), self.kpis, available_now)
        yield start_kpis(self.spark, self.silver, clean_records(records).schema, self.kpis, checkpoint("kpis"), available_now)

    def catch_up(self, files_per_batch: int | None = None) -> DataFrame:
        """Takes in all files that have landed and returns the KPI table."""
        for query in self.start_all(files_per_batch):
            run_available_now(query)
        return kpi_table(self.spark, self.kpis)


def medallion_stream_csv(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Streams every landed file through bronze and silver into the KPI table; returns its final state."""
    return FileStreams(spark, landing_dir, f"{job_dir(spark, 'files_medallion_stream')}/{input_key(landing_dir)}").catch_up()
