"""Writing jobs: gates protect gold, reruns are stable, exports round-trip."""

import glob
import os
from datetime import datetime, timedelta, timezone

import pytest

from salesmart.operators.merge import merge_delivery
from salesmart.operators.silver import silver_sales, silver_with_lineage
from salesmart.plans import incremental, medallion
from tests.rows import feed_df, feed_rows

RUN = datetime(2026, 7, 15, tzinfo=timezone.utc)


def rows_of(spark, path):
    return sorted(map(tuple, spark.read.parquet(path).collect()), key=repr)


def test_refresh_writes_all_tables_and_reruns_identically(spark, scratch):
    counts = {r["table"]: r["rows"] for r in medallion.refresh(
        spark, feed_df(spark), scratch, RUN, publish_names=False, min_rows=5).collect()}
    assert counts == {"retail_sales": 12, "silver_sales": 9, "fact_sales": 9, "dim_customer": 7,
                      "dim_product": 6, "dim_region": 6, "dim_date": 7, "kpi_dashboard": 6}
    first = {t: rows_of(spark, f"{scratch}/{t}") for t in counts}
    medallion.refresh(spark, feed_df(spark), scratch, RUN, publish_names=False, min_rows=5)
    assert {t: rows_of(spark, f"{scratch}/{t}") for t in counts} == first


def test_merge_replay_is_a_no_op_and_late_rows_win(spark):
    base = silver_with_lineage(feed_df(spark, feed_rows()[2:]))
    # Order 1's earliest record lands late, in the later delivery.
    late = feed_df(spark, feed_rows()[:2])
    once = merge_delivery(base, late)
    twice = merge_delivery(once, late)
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, twice.collect()), key=repr)
    assert {r["order_id"]: r["customer_id"] for r in once.collect()}[1] == "C1"
    rebuilt = silver_with_lineage(feed_df(spark))
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, rebuilt.collect()), key=repr)


def test_a_second_run_leaves_the_first_result_readable(spark, scratch):
    feed_df(spark).write.parquet(f"{scratch}/txn_feed.parquet")
    feed_df(spark).write.parquet(f"{scratch}/txn_increment.parquet")
    first = incremental.silver_incremental_merge(spark, scratch)
    second = incremental.silver_incremental_merge(spark, scratch)
    assert first.count() == second.count() == spark.table("merged.silver_sales").count() > 0


def test_job_families_leave_each_others_tables(spark, scratch):
    medallion.refresh(spark, feed_df(spark), f"{scratch}/lake", RUN, min_rows=5)
    before = spark.table("silver_sales").columns
    for name in ("txn_feed", "txn_increment"):
        feed_df(spark).write.parquet(f"{scratch}/{name}.parquet")
    incremental.kpi_dashboard_after_merge(spark, scratch)
    assert spark.table("silver_sales").columns == before and "ingestion_ts" in before
    assert spark.table("merged.kpi_dashboard").count() > 0


def test_bronze_rejects_missing_columns(spark, scratch):
    from salesmart.sources.tables import MissingColumns

    with pytest.raises(MissingColumns):
        medallion.write_bronze(spark, feed_df(spark).drop("region"), scratch, RUN)
    assert not os.path.exists(f"{scratch}/retail_sales")


def test_load_time_is_one_value_per_run(spark, scratch):
    bronze, n = medallion.write_bronze(spark, feed_df(spark), scratch, RUN + timedelta(hours=1))
    assert n == 12 and bronze.select("ingestion_ts").distinct().count() == 1


def test_kpi_refresh_writes_every_kpi_from_written_silver(spark, data_root):
    from salesmart.plans import kpi_refresh
    from tests.helpers import assert_same_rows, duck

    data_dir = f"{data_root}/odd"
    got = kpi_refresh.kpi_refresh(spark, data_dir).collect()
    assert [r["table"] for r in got] == kpi_refresh.KPI_TABLES
    assert_same_rows(got, duck(data_dir).execute(kpi_refresh.KPI_REFRESH_SQL).fetchall())


def test_published_tables_read_back_by_name(spark, scratch):
    medallion.refresh(spark, feed_df(spark), scratch, RUN, min_rows=5)
    for name in medallion.PUBLISHED:
        by_name = spark.table(name)
        by_path = spark.read.parquet(f"{scratch}/{name}")
        assert by_name.schema == by_path.schema
        assert sorted(map(tuple, by_name.collect()), key=repr) == sorted(map(tuple, by_path.collect()), key=repr)


def test_merge_shuffle_path_equals_broadcast_path(spark):
    from salesmart.operators.merge import merge_cleaned

    base = silver_with_lineage(feed_df(spark, feed_rows()[2:]))
    incoming = silver_with_lineage(feed_df(spark, feed_rows()[:4]))
    small = merge_cleaned(base, incoming)
    large = merge_cleaned(base, incoming, max_broadcast_keys=0)
    assert sorted(map(tuple, small.collect()), key=repr) == sorted(map(tuple, large.collect()), key=repr)
