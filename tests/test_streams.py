"""Streams over a multi-file feed, stopped and restarted, end equal to the batch results."""

import os
import random
import time
from datetime import timedelta

import pyarrow as pa
import pytest
import pyarrow.parquet as pq

from salesmart.operators import kpis
from salesmart.operators.silver import silver_with_lineage
from salesmart.plans import files
from salesmart.schemas import SILVER_COLUMNS
from salesmart.streaming import files_stream
from salesmart.streaming.common import run_available_now
from tests.rows import T0, feed_df
from tests.test_csv_files import FILES

ARROW_SCHEMA = pa.schema(
    [("order_id", pa.int64())]
    + [(c, pa.string()) for c in ["customer_id", "product_id", "region", "order_date", "quantity", "sales",
                                   "profit", "category", "sub_category", "src_file"]]
    + [("src_row", pa.int64()), ("received_at", pa.timestamp("us", tz="UTC"))]
)


def made_up_deliveries(n_files=6, rows_per_file=40, seed=7):
    """Made up for the test: deliveries in arrival order, re-sending ids with changed values."""
    rnd = random.Random(seed)
    regions = ["West", "East", " West ", "NA", None]
    out = []
    for k in range(n_files):
        rows = []
        for i in range(rows_per_file):
            oid = rnd.choice([None] + list(range(60)))
            rows.append((
                oid, rnd.choice(["C1", "C2", "c1 ", None, f"C{i}"]), f"P{rnd.randint(1, 9)}", rnd.choice(regions),
                rnd.choice(["2026-01-0" + str(rnd.randint(1, 9)), "", "2026-02-30", None]),
                rnd.choice(["1", "2", "", "two"]), rnd.choice(["100", "600.5", "1200", "oops", None, "-30"]),
                rnd.choice(["5", "NaN", "-1.25", ""]), "cat", "sub", f"delivery_{k}.csv", i + 2,
                T0 + timedelta(hours=k, seconds=i // 3),
            ))
        out.append(rows)
    return out


def write_deliveries(folder, deliveries, start=0):
    os.makedirs(folder, exist_ok=True)
    base = time.time() - 1000
    for k, rows in enumerate(deliveries, start=start):
        cols = list(zip(*rows))
        table = pa.table({name: list(col) for name, col in zip(ARROW_SCHEMA.names, cols)}, schema=ARROW_SCHEMA)
        path = os.path.join(folder, f"delivery_{k:03d}.parquet")
        pq.write_table(table, path)
        os.utime(path, (base + k, base + k))


def sorted_rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def assert_equals_batch(spark, scratch, deliveries):
    everything = silver_with_lineage(feed_df(spark, [r for d in deliveries for r in d]))
    streamed = spark.read.parquet(f"{scratch}/silver").select(*SILVER_COLUMNS)
    assert sorted_rows(streamed) == sorted_rows(everything.select(*SILVER_COLUMNS))
    assert sorted_rows(spark.read.parquet(f"{scratch}/kpi/table")) == sorted_rows(kpis.kpi_dashboard(everything))


def test_csv_stream_processes_each_file_once(spark, scratch):
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    names = sorted(FILES)
    base = time.time() - 1000
    for i, name in enumerate(names):
        path = os.path.join(landing, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as fh:
            fh.write(FILES[name].encode("utf-8"))
        os.utime(path, (base + i, base + i))
        run_available_now(files_stream.start_csv_stream(
            spark, landing, f"{out}/bronze", f"{out}/quarantine", f"{out}/_checkpoint"))
    streamed = spark.read.parquet(f"{out}/bronze").drop("batch_id", "ingestion_ts")
    records, quarantine = files.landed_records(spark, landing)
    assert sorted_rows(streamed) == sorted_rows(records)
    assert sorted_rows(spark.read.parquet(f"{out}/quarantine").drop("batch_id")) == sorted_rows(quarantine)


def test_many_small_files_do_not_make_many_micro_batches(spark, scratch):
    os.makedirs(f"{scratch}/landing")
    for k in range(70):  # made up for the test
        with open(f"{scratch}/landing/{k:02d}.csv", "w", encoding="utf-8") as fh:
            fh.write(FILES["b/three.csv"].split("\n")[0] + f"\n{k},C1,P1,West,2026-07-01,1,5,1,c,d")
    run_available_now(files_stream.start_csv_stream(spark, f"{scratch}/landing", f"{scratch}/bronze", f"{scratch}/quarantine", f"{scratch}/_checkpoint"))
    bronze = spark.read.parquet(f"{scratch}/bronze")
    assert sorted(int(r["order_id"]) for r in bronze.collect()) == list(range(70))
    assert bronze.select("batch_id").distinct().count() == 1

    layers = files_stream.FileStreams(spark, f"{scratch}/landing", f"{scratch}/lake")
    assert layers.catch_up().collect()[0]["total_sales"] == 350
    assert spark.read.parquet(layers.bronze).select("batch_id").distinct().count() == 1


@pytest.mark.parametrize("files_per_batch", [1, 64])
def test_landed_files_stream_through_all_layers(spark, scratch, files_per_batch):
    # Made up for the test: files that repeat orders, one with a header only and one without customers, both early.
    head, line = FILES["b/three.csv"].split("\n")[0], "{},{},P1,West,2026-07-01,1,{},1,c,d"
    made = {"a.csv": [], "b.csv": [line.format(7, "", 5)], "c.csv": [line.format(i, f"C{i % 3}", i) for i in (7, 8, 9, 8)], "d.csv": [line.format(i, "C1", 50) for i in (9, 10, "x", "")]}
    streams = files_stream.FileStreams(spark, f"{scratch}/landing", f"{scratch}/lake")
    os.makedirs(f"{scratch}/landing")
    base = time.time() - 1000
    for k, (name, lines) in enumerate(made.items()):
        with open(f"{scratch}/landing/{name}", "w", encoding="utf-8") as fh:
            fh.write("\n".join([head, *lines]))
        os.utime(f"{scratch}/landing/{name}", (base + k, base + k))
        if files_per_batch == 1 and k != 2:
            streams.catch_up(files_per_batch)
    found = streams.catch_up(files_per_batch)
    silver = files.silver_from_files(spark, f"{scratch}/landing")
    assert sorted_rows(spark.read.parquet(streams.silver).select(*files.FILE_SILVER_COLUMNS)) == sorted_rows(silver)
    assert sorted_rows(found) == sorted_rows(kpis.kpi_dashboard(silver)) == sorted_rows(spark.read.parquet(f"{streams.kpis}/table"))
