"""Jobs over several sources, the date backfill, the star export and customer analysis."""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from salesmart.operators import customers
from salesmart.operators.silver import silver_with_lineage
from salesmart.plans import backfill, consolidation, incremental
from salesmart.schemas import RAW_COLUMNS, SILVER_COLUMNS
from tests.helpers import assert_same_rows, duck
from tests.rows import feed_df, feed_rows

LANDED = ", ".join(["file_name string", "line_no long", *[f"{c} string" for c in RAW_COLUMNS]])


def landed_df(spark):
    """Made up for the test: records of landed files; one repeats order 2 of the feed, one has no usable order id."""
    return spark.createDataFrame([
        ("a.csv", 2, "2", "C1", "P1", "West", "2026-01-31", "1", "500.01", "60", "Technology", "Laptop"),
        ("a.csv", 3, "50", None, "P1", "West", None, "x", "10", "1", "Toys", None),
        ("b.csv", 2, "50", "C9", "P1", "West", None, "1", "11", "1", "Toys", None),
        ("b.csv", 3, "3", "C2", "P2", "east", "2026-03-31", None, "999", "0", "Furniture", "Sofa"),
        ("b.csv", 4, "n/a", "C2", "P2", "east", None, None, "999", "0", "Furniture", ""),
        ("b.csv", 5, "8", "c4 ", "P5", " North ", "2026-02-02", "1", None, "1.01", "Misc", 'a "quoted", text'),
    ], LANDED)


def test_the_first_arrival_over_all_sources_wins(spark):
    rows = feed_rows()
    got = {r["order_id"]: r for r in consolidation.consolidated_silver([feed_df(spark, rows[:6]), feed_df(spark, rows[6:9])], landed_df(spark)).collect()}
    assert set(got) == {1, 2, 3, 4, 5, 6, 7, 8, 50, None}
    assert (got[50]["src_file"], got[50]["src_row"], got[50]["quantity"], got[50]["received_at"]) == ("a.csv", 3, 1, None)
    assert got[None]["src_file"] == "b.csv" and got[2]["src_file"] == "f1.csv" and got[3]["region"] == "East"


def test_without_files_it_is_the_merged_silver(spark, data_root):
    data_dir = f"{data_root}/odd"
    feeds = [spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("txn_feed", "txn_increment")]
    got = consolidation.consolidated_silver(feeds, landed_df(spark).limit(0)).select(*SILVER_COLUMNS)
    assert_same_rows(got.collect(), duck(data_dir).execute(incremental.SILVER_INCREMENTAL_MERGE_SQL).fetchall())


def test_reconciliation(spark):
    got = {r["order_id"]: tuple(r)[1:] for r in consolidation.reconcile(landed_df(spark), feed_df(spark)).collect()}
    assert {k: v[:4] for k, v in got.items()} == {
        2: ("a.csv", 2, "same", ""), 50: ("a.csv", 3, "new", None),
        3: ("b.csv", 3, "different", "region,sales"), 8: ("b.csv", 5, "same", ""),
    }
    assert got[3][4] == -1 and got[2][4] == 0 and got[50][4] is None


def test_backfill_dates_only_what_is_undated(spark, scratch):
    feed = feed_df(spark)
    silver = silver_with_lineage(feed)
    once = backfill.backfill_dates(silver, feed, backfill.US_DATE)
    assert [(r["order_id"], r["order_date"]) for r in once.where("backfilled").collect()] == [(7, date(2026, 3, 15))]
    assert once.count() == silver.count()
    assert backfill.backfill_dates(once, feed, backfill.US_DATE).where("backfilled").count() == 0
    assert backfill.backfill_dates(silver, feed).where("backfilled").count() == 0
    assert silver_with_lineage(feed, date_format=backfill.US_DATE).where("order_date IS NOT NULL").count() == 1


def ranked_right(rows, score):
    """The chance that a churned customer scores above another, ties counting half."""
    gone, others = [score(r) for r in rows if r["churned"]], [score(r) for r in rows if not r["churned"]]
    return sum((a > b) + (a == b) / 2 for a in gone for b in others) / (len(gone) * len(others))


def test_churn_prediction_beats_recency_and_sees_no_later_order(spark, data_root):
    silver = silver_with_lineage(spark.read.parquet(f"{data_root}/sf0.01/txn_feed.parquet"))
    orders = customers.dated_orders(silver).select("customer_id", "order_date", "revenue").persist()
    cutoff = orders.agg(F.max("order_date")).first()[0] - timedelta(days=90)
    got = customers.churn_prediction(orders, cutoff).collect()
    last = {r[0]: r[1] for r in orders.where(F.col("order_date") <= cutoff).groupBy("customer_id").agg(F.max("order_date")).collect()}
    assert {r["customer_id"] for r in got} == set(last)
    assert ranked_right(got, lambda r: r["churn_probability"]) > 0.02 + ranked_right(got, lambda r: (cutoff - last[r["customer_id"]]).days)
    assert abs(sum(r["churn_probability"] for r in got) - sum(r["churned"] for r in got)) < 0.1 * len(got)
    unknown = {r["customer_id"]: r["churn_probability"] for r in customers.churn_prediction(orders.where(F.col("order_date") <= cutoff), cutoff).collect()}
    assert unknown == pytest.approx({r["customer_id"]: r["churn_probability"] for r in got})


def test_customer_analysis_of_few_orders(spark):
    silver = silver_with_lineage(feed_df(spark))
    assert {r["churn_probability"] for r in customers.churn_prediction(silver).collect()} <= {0.0, 0.5, 1.0}
    assert customers.rfm_scores(silver.limit(0)).count() == customers.cohort_retention(silver.limit(0)).count() == customers.churn_prediction(silver.limit(0)).count() == 0
    assert customers.cohort_retention(silver).where("months_since = 0 AND retention_pct <> 100").count() == 0
