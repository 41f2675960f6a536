"""Jobs for BI and purchasing over the feed: dimension history, the sales cube, price review and demand."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators import cube, demand, history, prices
from salesmart.plans.medallion import write_silver
from salesmart.plans.reports import silver, with_silver
from salesmart.plans.storage import run_dir, write_parquet


def dimension_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes every version of each customer and product as two gold tables, and returns both in one."""
    lake_dir = run_dir(spark, "history")
    rows, _ = write_silver(spark, silver(spark, data_dir), lake_dir)
    versions = {
        "customer": history.dimension_versions(rows, "customer_id", ["customer_segment"]),
        "product": history.dimension_versions(rows, "product_id", ["category", "sub_category"]),
    }
    tables = []
    for name, df in versions.items():
        path = f"{lake_dir}/{name}_history"
        write_parquet(df, path)
        tables.append(spark.read.parquet(path).withColumnRenamed(f"{name}_id", "member_id").withColumn("dimension", F.lit(name)))
    return tables[0].unionByName(tables[1], allowMissingColumns=True).select(
        "dimension", "member_id", "customer_segment", "category", "sub_category", "valid_from", "valid_to", "is_current")


DIMENSION_HISTORY_SQL = with_silver(
    """
, members AS (
    SELECT 'customer' AS dimension, customer_id AS member_id, customer_segment, NULL AS category, NULL AS sub_category, received_at, src_file, src_row FROM silver
    UNION ALL SELECT 'product', product_id, NULL, category, sub_category, received_at, src_file, src_row FROM silver
),
seen AS (SELECT * FROM members QUALIFY row_number() OVER (PARTITION BY dimension, member_id, received_at ORDER BY src_file DESC, src_row DESC) = 1),
versions AS (
    SELECT * FROM seen WINDOW w AS (PARTITION BY dimension, member_id ORDER BY received_at)
    QUALIFY row_number() OVER w = 1 OR lag(customer_segment) OVER w IS DISTINCT FROM customer_segment
         OR lag(category) OVER w IS DISTINCT FROM category OR lag(sub_category) OVER w IS DISTINCT FROM sub_category
)
SELECT dimension, member_id, customer_segment, category, sub_category, received_at AS valid_from,
       lead(received_at) OVER w AS valid_to, lead(received_at) OVER w IS NULL AS is_current
FROM versions WINDOW w AS (PARTITION BY dimension, member_id ORDER BY received_at)
"""
)


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes sales measures for every combination of region, category, segment and month, with all subtotals."""
    path = f"{run_dir(spark, 'sales_cube')}/sales_cube"
    write_parquet(cube.sales_cube(silver(spark, data_dir)), path)
    return spark.read.parquet(path)


SALES_CUBE_SQL = with_silver(
    """
, months AS (SELECT *, CAST(date_trunc('month', order_date) AS DATE) AS order_month FROM silver)
SELECT concat_ws(',', CASE WHEN grouping(region) = 0 THEN 'region' END, CASE WHEN grouping(category) = 0 THEN 'category' END,
                 CASE WHEN grouping(customer_segment) = 0 THEN 'customer_segment' END, CASE WHEN grouping(order_month) = 0 THEN 'order_month' END) AS grouped_by,
       region, category, customer_segment, order_month, count(*) AS orders, count(DISTINCT customer_id) AS unique_customers,
       sum(quantity) AS units, sum(sales) AS total_sales, sum(profit) AS total_profit, sum(revenue) AS total_revenue
FROM months GROUP BY CUBE (region, category, customer_segment, order_month)
HAVING count(*) > 0
"""
)


def price_outlier_review(spark: SparkSession, data_dir: str, factor: int | Decimal = 10) -> DataFrame:
    """Orders priced at ``factor`` times the usual price of their product or more, to be checked for slips."""
    return prices.price_outliers(silver(spark, data_dir), factor)


PRICE_OUTLIER_REVIEW_SQL = with_silver(
    """
, ranked AS (
    SELECT product_id, sales, row_number() OVER (PARTITION BY product_id ORDER BY sales) AS i, count(*) OVER (PARTITION BY product_id) AS n
    FROM silver WHERE sales > 0
),
usual AS (
    SELECT product_id, CAST(CAST(sum(sales) AS DECIMAL(28,3)) * CASE WHEN count(*) = 1 THEN 1.0 ELSE 0.5 END AS DECIMAL(20,3)) AS usual_price
    FROM ranked WHERE i IN ((n + 1) // 2, n // 2 + 1) GROUP BY product_id
)
SELECT order_id, product_id, sales, usual_price, abs(sales)::DOUBLE / usual_price::DOUBLE AS price_ratio
FROM silver JOIN usual USING (product_id) WHERE abs(sales) >= 10 * usual_price
"""
)


def product_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units of every product in the last 28 days, forecast from the orders before them, beside what was ordered."""
    return demand.demand_forecast(silver(spark, data_dir))
