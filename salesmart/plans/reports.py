"""Read-only reports over the point-of-sale feed.

Each function takes a SparkSession and the data folder holding the feed tables
(``<data_dir>/txn_feed.parquet``) and returns a lazy DataFrame; nothing is
collected. Silver is derived from the feed inside the same plan, so Catalyst
prunes every column a report does not use down to the Parquet scan.

Beside each report is the same computation in standard SQL over a table named
``txn_feed`` (DuckDB dialect), used by the test suite as an independent check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from salesmart.operators import audit, dimensions, kpis, quality, star
from salesmart.operators.dedup import dedup_orders as _dedup
from salesmart.operators.silver import silver_with_lineage
from salesmart.schemas import ARRIVAL_ORDER, SILVER_COLUMNS
from salesmart.plans.storage import run_dir, write_parquet
from salesmart.sources.tables import read_feed

FEED = "txn_feed"


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, data_dir, FEED)


def silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver over the feed, with the lineage columns used for arrival order."""
    return silver_with_lineage(feed(spark, data_dir))


# ---------------------------------------------------------------- SQL building blocks

# First arrival per order id (null ids form one group), then the silver rules.
SILVER_CTE = r"""
kept AS (
    SELECT * FROM txn_feed
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY received_at, src_file, src_row) = 1
),
typed AS (
    SELECT *,
        COALESCE(CASE WHEN regexp_full_match(quantity, '-?[0-9]+(\.[0-9]+)?')
                      THEN TRY_CAST(quantity AS DECIMAL(18,2)) END, CAST(1 AS DECIMAL(18,2))) AS q,
        COALESCE(CASE WHEN regexp_full_match(sales, '-?[0-9]+(\.[0-9]+)?')
                      THEN TRY_CAST(sales AS DECIMAL(18,2)) END, CAST(0 AS DECIMAL(18,2))) AS s,
        COALESCE(CASE WHEN regexp_full_match(profit, '-?[0-9]+(\.[0-9]+)?')
                      THEN TRY_CAST(profit AS DECIMAL(18,2)) END, CAST(0 AS DECIMAL(18,2))) AS p,
        CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND NOT starts_with(order_date, '0000')
             THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) END AS d
    FROM kept
),
silver AS (
    SELECT order_id, customer_id, product_id, region, d AS order_date,
           q AS quantity, s AS sales, p AS profit, category, sub_category,
           timezone('UTC', received_at) AS received_at,
           TRY_CAST(CAST(s AS DECIMAL(38,2)) * q AS DECIMAL(18,2)) AS revenue,
           CASE WHEN s > 1000 THEN 'High Value' WHEN s > 500 THEN 'Medium Value'
                ELSE 'Low Value' END AS customer_segment,
           src_file, src_row
    FROM typed
)
"""


def with_silver(body: str, source: str = "txn_feed") -> str:
    """``body`` preceded by the silver CTEs, reading raw rows from ``source``."""
    cte = SILVER_CTE.replace("SELECT * FROM txn_feed", f"SELECT * FROM {source}", 1)
    return "WITH " + cte.strip() + "\n" + body.strip() + "\n"




# ---------------------------------------------------------------- bronze and silver


def dedup_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """First arriving record of each order id, values untouched."""
    return _dedup(feed(spark, data_dir))


DEDUP_ORDERS_SQL = r"""
SELECT order_id, customer_id, product_id, region, order_date, quantity, sales, profit,
       category, sub_category, src_file, src_row, timezone('UTC', received_at) AS received_at
FROM txn_feed
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY received_at, src_file, src_row) = 1
"""


def silver_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """One cleaned, typed and enriched row per order."""
    return silver(spark, data_dir).select(*SILVER_COLUMNS)


SILVER_SALES_SQL = with_silver(
    """
SELECT order_id, customer_id, product_id, region, order_date, quantity, sales, profit,
       category, sub_category, received_at, revenue, customer_segment
FROM silver
"""
)


def coercion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing and unparseable measure and date values among the kept records."""
    return audit.coercion_report(_dedup(feed(spark, data_dir)))


COERCION_REPORT_SQL = r"""
WITH kept AS (
    SELECT * FROM txn_feed
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY received_at, src_file, src_row) = 1
),
vals AS (
    SELECT 'quantity' AS "column", quantity AS v,
           regexp_full_match(quantity, '-?[0-9]+(\.[0-9]+)?')
           AND TRY_CAST(quantity AS DECIMAL(18,2)) IS NOT NULL AS ok FROM kept
    UNION ALL
    SELECT 'sales', sales, regexp_full_match(sales, '-?[0-9]+(\.[0-9]+)?')
           AND TRY_CAST(sales AS DECIMAL(18,2)) IS NOT NULL FROM kept
    UNION ALL
    SELECT 'profit', profit, regexp_full_match(profit, '-?[0-9]+(\.[0-9]+)?')
           AND TRY_CAST(profit AS DECIMAL(18,2)) IS NOT NULL FROM kept
    UNION ALL
    SELECT 'order_date', order_date, regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND NOT starts_with(order_date, '0000')
           AND try_strptime(order_date, '%Y-%m-%d') IS NOT NULL FROM kept
)
SELECT "column", CAST(count(*) AS BIGINT) AS "rows",
       CAST(count(*) FILTER (WHERE v IS NULL OR v = '') AS BIGINT) AS missing,
       CAST(count(*) FILTER (WHERE NOT (v IS NULL OR v = '') AND NOT ok) AS BIGINT) AS unparseable,
       CAST(count(*) FILTER (WHERE v IS NULL OR v = '' OR NOT ok) AS BIGINT) AS replaced
FROM vals GROUP BY "column"
"""


def duplicate_orders_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order ids that arrived more than once, their versions and the kept copy."""
    return audit.duplicate_orders_audit(feed(spark, data_dir))


DUPLICATE_ORDERS_AUDIT_SQL = r"""
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY received_at, src_file, src_row) AS rn
    FROM txn_feed
)
SELECT order_id,
       CAST(count(*) AS BIGINT) AS copies,
       CAST(count(DISTINCT (order_id, customer_id, product_id, region, order_date, quantity, sales,
                            profit, category, sub_category)) AS BIGINT) AS versions,
       timezone('UTC', min(received_at)) AS first_received_at,
       timezone('UTC', max(received_at)) AS last_received_at,
       max(src_file) FILTER (WHERE rn = 1) AS kept_src_file,
       max(src_row) FILTER (WHERE rn = 1) AS kept_src_row
FROM ranked
GROUP BY order_id
HAVING count(*) > 1
"""


def quality_gates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two acceptance gates evaluated on silver."""
    return quality.quality_gates(silver(spark, data_dir))


QUALITY_GATES_SQL = with_silver(
    """
SELECT 'min_rows' AS "check", CAST(count(*) AS DECIMAL(38,2)) AS observed,
       CAST(1000 AS DECIMAL(38,2)) AS threshold, count(*) >= 1000 AS passed FROM silver
UNION ALL
SELECT 'positive_sales', CAST(COALESCE(sum(sales), 0) AS DECIMAL(38,2)),
       CAST(0 AS DECIMAL(38,2)), COALESCE(sum(sales), 0) > 0 FROM silver
"""
)


def preview_limit(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` silver rows in arrival order, without quantity.

    Planned as a take-ordered (each task keeps its first n), then numbered.
    """
    s = silver(spark, data_dir)
    order = [F.col(c).asc() for c in ARRIVAL_ORDER]
    first = s.orderBy(*order).limit(n)
    return first.withColumn("position", F.row_number().over(Window.orderBy(*order))).select(
        "position", "order_id", "customer_id", "product_id", "region", "order_date",
        "sales", "profit", "revenue",
    )


PREVIEW_LIMIT_SQL = with_silver(
    """
SELECT CAST(row_number() OVER (ORDER BY received_at, src_file, src_row) AS INTEGER) AS position,
       order_id, customer_id, product_id, region, order_date, sales, profit, revenue
FROM silver
ORDER BY received_at, src_file, src_row
LIMIT 10
"""
)


# ---------------------------------------------------------------- star schema


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine-column gold fact table."""
    return star.fact_sales(silver(spark, data_dir))


FACT_SALES_SQL = with_silver(
    """
SELECT order_id, customer_id, product_id, region, order_date, quantity, sales, profit, revenue
FROM silver
"""
)


def dim_customer_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every observed (customer, value segment) pair."""
    return dimensions.dim_customer(silver(spark, data_dir), "distinct")


DIM_CUSTOMER_DISTINCT_SQL = with_silver("SELECT DISTINCT customer_id, customer_segment FROM silver")


def dim_customer_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per customer with the segment of its first order."""
    return dimensions.dim_customer(silver(spark, data_dir), "first")


DIM_CUSTOMER_FIRST_SQL = with_silver(
    """
SELECT customer_id, customer_segment FROM silver
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY received_at, src_file, src_row) = 1
"""
)


def dim_customer_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per customer with the segment of its last order (the default)."""
    return dimensions.dim_customer(silver(spark, data_dir), "last")


DIM_CUSTOMER_LAST_SQL = with_silver(
    """
SELECT customer_id, customer_segment FROM silver
QUALIFY row_number() OVER (PARTITION BY customer_id
                           ORDER BY received_at DESC, src_file DESC, src_row DESC) = 1
"""
)


def dim_product_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every observed (product, category, sub_category) combination."""
    return dimensions.dim_product(silver(spark, data_dir), "distinct")


DIM_PRODUCT_DISTINCT_SQL = with_silver("SELECT DISTINCT product_id, category, sub_category FROM silver")


def dim_product_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per product with the attributes of its first order."""
    return dimensions.dim_product(silver(spark, data_dir), "first")


DIM_PRODUCT_FIRST_SQL = with_silver(
    """
SELECT product_id, category, sub_category FROM silver
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY received_at, src_file, src_row) = 1
"""
)


def dim_product_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per product with the attributes of its last order (the default)."""
    return dimensions.dim_product(silver(spark, data_dir), "last")


DIM_PRODUCT_LAST_SQL = with_silver(
    """
SELECT product_id, category, sub_category FROM silver
QUALIFY row_number() OVER (PARTITION BY product_id
                           ORDER BY received_at DESC, src_file DESC, src_row DESC) = 1
"""
)


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed order dates with integer year, month, day and quarter."""
    return dimensions.dim_date(silver(spark, data_dir))


DIM_DATE_SQL = with_silver(
    """
SELECT order_date, CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
       CAST(day(order_date) AS INTEGER) AS day, CAST(quarter(order_date) AS INTEGER) AS quarter
FROM (SELECT DISTINCT order_date FROM silver)
"""
)


def dim_date_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed order dates with zero-padded text year, month and day."""
    return dimensions.dim_date_text(silver(spark, data_dir))


DIM_DATE_TEXT_SQL = with_silver(
    """
SELECT order_date, strftime(order_date, '%Y') AS year, strftime(order_date, '%m') AS month,
       strftime(order_date, '%d') AS day
FROM (SELECT DISTINCT order_date FROM silver)
"""
)


def dim_region_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct regions numbered alphabetically by code point, null last."""
    return dimensions.dim_region_sorted(silver(spark, data_dir))


DIM_REGION_SORTED_SQL = with_silver(
    """
SELECT region, CAST(row_number() OVER (ORDER BY region ASC NULLS LAST) AS INTEGER) AS region_id
FROM (SELECT DISTINCT region FROM silver)
"""
)


def dim_region_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct regions numbered by first appearance in arrival order."""
    return dimensions.dim_region_first_seen(silver(spark, data_dir))


DIM_REGION_FIRST_SEEN_SQL = with_silver(
    """
SELECT region, CAST(row_number() OVER (ORDER BY r, f, s) AS INTEGER) AS region_id
FROM (SELECT region, arg_min(received_at, (received_at, src_file, src_row)) AS r,
             arg_min(src_file, (received_at, src_file, src_row)) AS f,
             arg_min(src_row, (received_at, src_file, src_row)) AS s
      FROM silver GROUP BY region)
"""
)


def star_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact table joined to the default keyed dimensions.

    The fact table and all four dimensions come from silver, so silver is
    written once to the lake and read back: the deduplication runs once instead
    of once per dimension.
    """
    path = f"{run_dir(spark, 'star_view')}/silver_sales"
    write_parquet(silver(spark, data_dir), path)
    return star.star_view_from_silver(spark.read.parquet(path))


STAR_VIEW_SQL = with_silver(
    """
, dc AS (SELECT customer_id, customer_segment FROM silver
         QUALIFY row_number() OVER (PARTITION BY customer_id
                                    ORDER BY received_at DESC, src_file DESC, src_row DESC) = 1),
dp AS (SELECT product_id, category, sub_category FROM silver
       QUALIFY row_number() OVER (PARTITION BY product_id
                                  ORDER BY received_at DESC, src_file DESC, src_row DESC) = 1),
dr AS (SELECT region, CAST(row_number() OVER (ORDER BY region ASC NULLS LAST) AS INTEGER) AS region_id
       FROM (SELECT DISTINCT region FROM silver))
SELECT f.order_id, f.customer_id, f.product_id, f.region, f.order_date, f.quantity, f.sales,
       f.profit, f.revenue, dc.customer_segment, dp.category, dp.sub_category, dr.region_id,
       CAST(year(f.order_date) AS INTEGER) AS year, CAST(month(f.order_date) AS INTEGER) AS month,
       CAST(day(f.order_date) AS INTEGER) AS day, CAST(quarter(f.order_date) AS INTEGER) AS quarter
FROM silver f
LEFT JOIN dc ON f.customer_id IS NOT DISTINCT FROM dc.customer_id
LEFT JOIN dp ON f.product_id IS NOT DISTINCT FROM dp.product_id
LEFT JOIN dr ON f.region IS NOT DISTINCT FROM dr.region
"""
)


# ---------------------------------------------------------------- KPIs

_DASHBOARD_SELECT = """
SELECT region, sum(sales) AS total_sales,
       CAST(sum(profit) AS DOUBLE) / count(*) AS avg_profit,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS unique_customers
FROM silver {where} GROUP BY region
"""


def kpi_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total sales, average profit and unique customers per region."""
    return kpis.kpi_dashboard(silver(spark, data_dir))


KPI_DASHBOARD_SQL = with_silver(_DASHBOARD_SELECT.format(where=""))


def kpi_dashboard_known_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The regional KPI table without the null-region group."""
    return kpis.kpi_dashboard(silver(spark, data_dir), drop_null_region=True)


KPI_DASHBOARD_KNOWN_REGIONS_SQL = with_silver(_DASHBOARD_SELECT.format(where="WHERE region IS NOT NULL"))


def kpi_total_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total sales and order count over all silver rows."""
    return kpis.total_sales(silver(spark, data_dir))


KPI_TOTAL_SALES_SQL = with_silver(
    "SELECT sum(sales) AS total_sales, CAST(count(*) AS BIGINT) AS orders FROM silver"
)

_REPEAT_SQL = """
, per AS (SELECT {keys}customer_id, count(*) AS n FROM silver
          WHERE true {extra} GROUP BY {keys}customer_id)
SELECT {keys}CAST(count(customer_id) AS BIGINT) AS customers,
       CAST(count(customer_id) FILTER (WHERE n >= 2) AS BIGINT) AS repeat_customers,
       CASE WHEN count(customer_id) <> 0
           THEN 100.0 * CAST(count(customer_id) FILTER (WHERE n >= 2) AS DOUBLE) / count(customer_id) END
           AS repeat_customer_pct
FROM per {group}
"""


def _repeat_sql(keys: str, extra: str = "") -> str:
    group = f"GROUP BY {keys.rstrip(', ')}" if keys else ""
    return with_silver(_REPEAT_SQL.format(keys=keys, extra=extra, group=group))


def kpi_repeat_customer_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentage of customers with at least two orders."""
    return kpis.repeat_customer_pct(silver(spark, data_dir))


KPI_REPEAT_CUSTOMER_PCT_SQL = _repeat_sql("")


def kpi_repeat_customer_pct_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentage of repeat customers within each region."""
    return kpis.repeat_customer_pct(silver(spark, data_dir), ["region"])


KPI_REPEAT_CUSTOMER_PCT_BY_REGION_SQL = _repeat_sql("region, ")


def kpi_repeat_customer_pct_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentage of repeat customers within each calendar year of dated orders."""
    s = silver(spark, data_dir).where(F.col("order_date").isNotNull())
    return kpis.repeat_customer_pct(s.withColumn("year", F.year("order_date")), ["year"])


KPI_REPEAT_CUSTOMER_PCT_BY_YEAR_SQL = with_silver(
    """
, per AS (SELECT CAST(year(order_date) AS INTEGER) AS year, customer_id, count(*) AS n FROM silver
          WHERE customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY 1, 2)
SELECT year, CAST(count(*) AS BIGINT) AS customers,
       CAST(count(*) FILTER (WHERE n >= 2) AS BIGINT) AS repeat_customers,
       100.0 * CAST(count(*) FILTER (WHERE n >= 2) AS DOUBLE) / count(*) AS repeat_customer_pct
FROM per GROUP BY year
"""
)


def kpi_avg_basket_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units per order over all silver rows."""
    return kpis.avg_basket_size(silver(spark, data_dir))


KPI_AVG_BASKET_SIZE_SQL = with_silver(
    """
SELECT sum(quantity) AS units, CAST(count(*) AS BIGINT) AS orders,
       CASE WHEN count(*) <> 0 THEN CAST(sum(quantity) AS DOUBLE) / count(*) END AS avg_basket_size
FROM silver
"""
)


def kpi_avg_basket_size_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units per order within each region."""
    return kpis.avg_basket_size(silver(spark, data_dir), ["region"])


KPI_AVG_BASKET_SIZE_BY_REGION_SQL = with_silver(
    """
SELECT region, sum(quantity) AS units, CAST(count(*) AS BIGINT) AS orders,
       CAST(sum(quantity) AS DOUBLE) / count(*) AS avg_basket_size
FROM silver GROUP BY region
"""
)


def kpi_revenue_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per order over all silver rows."""
    return kpis.revenue_per_order(silver(spark, data_dir))


KPI_REVENUE_PER_ORDER_SQL = with_silver(
    """
SELECT sum(revenue) AS total_revenue, CAST(count(*) AS BIGINT) AS orders,
       CASE WHEN count(*) <> 0 THEN CAST(sum(revenue) AS DOUBLE) / count(*) END AS revenue_per_order
FROM silver
"""
)


def kpi_revenue_per_order_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per order within each region."""
    return kpis.revenue_per_order(silver(spark, data_dir), ["region"])


KPI_REVENUE_PER_ORDER_BY_REGION_SQL = with_silver(
    """
SELECT region, sum(revenue) AS total_revenue, CAST(count(*) AS BIGINT) AS orders,
       CAST(sum(revenue) AS DOUBLE) / count(*) AS revenue_per_order
FROM silver GROUP BY region
"""
)


def kpi_region_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profit and profit margin per region."""
    return kpis.region_profitability(silver(spark, data_dir))


KPI_REGION_PROFITABILITY_SQL = with_silver(
    """
SELECT region, sum(sales) AS total_sales, sum(profit) AS total_profit,
       CASE WHEN sum(sales) <> 0 THEN CAST(sum(profit) AS DOUBLE) / CAST(sum(sales) AS DOUBLE) END AS margin
FROM silver GROUP BY region
"""
)


def kpi_segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, customers and revenue per transaction value segment."""
    return kpis.segment_summary(silver(spark, data_dir))


KPI_SEGMENT_SUMMARY_SQL = with_silver(
    """
SELECT customer_segment, CAST(count(*) AS BIGINT) AS orders,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS customers, sum(revenue) AS total_revenue
FROM silver GROUP BY customer_segment
"""
)


def kpi_unique_customers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct customers per region (HyperLogLog++)."""
    return kpis.unique_customers_approx(silver(spark, data_dir))


def region_sales_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each region's share of total sales."""
    return kpis.region_sales_share(silver(spark, data_dir))


REGION_SALES_SHARE_SQL = with_silver(
    """
, per AS (SELECT region, sum(sales) AS total_sales FROM silver GROUP BY region)
SELECT region, total_sales,
       CASE WHEN sum(total_sales) OVER () <> 0
            THEN 100.0 * CAST(total_sales AS DOUBLE) / CAST(sum(total_sales) OVER () AS DOUBLE) END AS share_pct
FROM per
"""
)

_GROWTH_SQL = """
, per AS (SELECT region, CAST(date_trunc('{unit}', order_date) AS DATE) AS {col}, sum(sales) AS total_sales
          FROM silver WHERE order_date IS NOT NULL GROUP BY 1, 2)
SELECT a.region, a.{col}, a.total_sales, b.total_sales AS prev_sales,
       CASE WHEN b.total_sales <> 0
            THEN 100.0 * CAST(a.total_sales - b.total_sales AS DOUBLE) / CAST(b.total_sales AS DOUBLE) END
           AS growth_pct
FROM per a LEFT JOIN per b
  ON a.region IS NOT DISTINCT FROM b.region AND b.{col} = CAST(a.{col} - INTERVAL '{months} month' AS DATE)
"""


def kpi_regional_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-over-month sales growth per region."""
    return kpis.regional_growth(silver(spark, data_dir))


KPI_REGIONAL_GROWTH_SQL = with_silver(_GROWTH_SQL.format(unit="month", col="month", months=1))


def kpi_regional_growth_quarterly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarter-over-quarter sales growth per region."""
    return kpis.regional_growth_quarterly(silver(spark, data_dir))


KPI_REGIONAL_GROWTH_QUARTERLY_SQL = with_silver(
    _GROWTH_SQL.format(unit="quarter", col="quarter_start", months=3)
)


def kpi_top_product_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten products by profit margin."""
    return kpis.top_product_margin(silver(spark, data_dir), 10)


KPI_TOP_PRODUCT_MARGIN_SQL = with_silver(
    """
, per AS (SELECT product_id, sum(sales) AS total_sales, sum(profit) AS total_profit FROM silver
          WHERE product_id IS NOT NULL GROUP BY product_id HAVING sum(sales) > 0)
SELECT CAST(row_number() OVER (ORDER BY CAST(total_profit AS DOUBLE) / CAST(total_sales AS DOUBLE) DESC,
                                        product_id) AS INTEGER) AS rank,
       product_id, total_sales, total_profit,
       CAST(total_profit AS DOUBLE) / CAST(total_sales AS DOUBLE) AS margin
FROM per
ORDER BY rank
LIMIT 10
"""
)


def kpi_top_product_margin_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five products by profit margin within each region."""
    return kpis.top_product_margin_by_region(silver(spark, data_dir), 5)


KPI_TOP_PRODUCT_MARGIN_BY_REGION_SQL = with_silver(
    """
, per AS (SELECT region, product_id, sum(sales) AS total_sales, sum(profit) AS total_profit FROM silver
          WHERE product_id IS NOT NULL GROUP BY region, product_id HAVING sum(sales) > 0),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY region
                      ORDER BY CAST(total_profit AS DOUBLE) / CAST(total_sales AS DOUBLE) DESC, product_id)
                      AS INTEGER) AS rank FROM per)
SELECT region, rank, product_id, total_sales, total_profit,
       CAST(total_profit AS DOUBLE) / CAST(total_sales AS DOUBLE) AS margin
FROM ranked WHERE rank <= 5
"""
)


def kpi_churn_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn risk band per customer as of the latest order date."""
    return kpis.churn_risk(silver(spark, data_dir))


_CHURN_CTE = """
, last AS (SELECT customer_id, max(order_date) AS last_order_date FROM silver
           WHERE customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY customer_id),
banded AS (SELECT customer_id, last_order_date,
                  CAST(date_diff('day', last_order_date, (SELECT max(order_date) FROM silver)) AS INTEGER)
                      AS days_since
           FROM last)
"""

KPI_CHURN_RISK_SQL = with_silver(
    _CHURN_CTE
    + """
SELECT customer_id, last_order_date, days_since,
       CASE WHEN days_since > 90 THEN 'High' WHEN days_since > 30 THEN 'Medium' ELSE 'Low' END AS churn_risk
FROM banded
"""
)


def kpi_churn_risk_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of customers per churn risk band."""
    return kpis.churn_risk_mix(silver(spark, data_dir))


KPI_CHURN_RISK_MIX_SQL = with_silver(
    _CHURN_CTE
    + """
SELECT CASE WHEN days_since > 90 THEN 'High' WHEN days_since > 30 THEN 'Medium' ELSE 'Low' END AS churn_risk,
       CAST(count(*) AS BIGINT) AS customers
FROM banded GROUP BY 1
"""
)


def kpi_sales_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regional dashboard measures per calendar month."""
    return kpis.sales_by_month(silver(spark, data_dir))


KPI_SALES_BY_MONTH_SQL = with_silver(
    """
SELECT region, CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
       sum(sales) AS total_sales, CAST(count(*) AS BIGINT) AS orders,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS unique_customers
FROM silver WHERE order_date IS NOT NULL GROUP BY 1, 2, 3
"""
)


def kpi_sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales, profit, revenue and orders per category and sub-category."""
    return kpis.sales_by_category(silver(spark, data_dir))


KPI_SALES_BY_CATEGORY_SQL = with_silver(
    """
SELECT category, sub_category, sum(sales) AS total_sales, sum(profit) AS total_profit,
       sum(revenue) AS total_revenue, CAST(count(*) AS BIGINT) AS orders
FROM silver GROUP BY category, sub_category
"""
)


def kpi_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sales trend on the date dimension."""
    return kpis.daily_sales(silver(spark, data_dir))


KPI_DAILY_SALES_SQL = with_silver(
    """
SELECT order_date, CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
       CAST(day(order_date) AS INTEGER) AS day, CAST(quarter(order_date) AS INTEGER) AS quarter,
       sum(sales) AS total_sales, CAST(count(*) AS BIGINT) AS orders
FROM silver GROUP BY order_date
"""
)



# ---------------------------------------------------------------- feed quality


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per received day and how many landed over two days after their order date."""
    return audit.late_arrivals(feed(spark, data_dir), 2)


LATE_ARRIVAL_REPORT_SQL = r"""
WITH r AS (
    SELECT CAST(timezone('UTC', received_at) AS DATE) AS received_date,
           CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND NOT starts_with(order_date, '0000')
                THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) END AS d
    FROM txn_feed
)
SELECT received_date, CAST(count(*) AS BIGINT) AS records, CAST(count(d) AS BIGINT) AS dated_records,
       CAST(count(*) FILTER (WHERE date_diff('day', d, received_date) > 2) AS BIGINT) AS late_records,
       CAST(max(date_diff('day', d, received_date)) AS INTEGER) AS max_delay_days
FROM r GROUP BY received_date
"""


def kpi_dashboard_canonical_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The regional KPI table with every region under its most frequent spelling."""
    return kpis.kpi_dashboard_canonical(silver(spark, data_dir))


KPI_DASHBOARD_CANONICAL_REGIONS_SQL = with_silver(
    """
, spelled AS (SELECT *, CASE WHEN lower(trim(region)) NOT IN ('', 'na') THEN trim(region) END AS spelling FROM silver),
names AS (
    SELECT lower(spelling) AS region_key, spelling FROM spelled WHERE spelling IS NOT NULL GROUP BY spelling
    QUALIFY row_number() OVER (PARTITION BY lower(spelling) ORDER BY count(*) DESC, spelling) = 1
)
SELECT names.spelling AS region, sum(sales) AS total_sales, CAST(sum(profit) AS DOUBLE) / count(*) AS avg_profit,
       count(DISTINCT customer_id) AS unique_customers
FROM spelled LEFT JOIN names ON region_key = lower(spelled.spelling) GROUP BY names.spelling
"""
)


def region_text_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver region values grouped by their trimmed, lower-cased form."""
    return audit.region_variants(silver(spark, data_dir))


REGION_TEXT_VARIANTS_SQL = with_silver(
    """
, v AS (SELECT region, count(*) AS n, lower(trim(region)) AS region_key FROM silver
        WHERE region IS NOT NULL GROUP BY region)
SELECT region_key, region, CAST(n AS BIGINT) AS rows,
       CAST(count(*) OVER (PARTITION BY region_key) AS BIGINT) AS variants,
       row_number() OVER (PARTITION BY region_key ORDER BY n DESC, region) = 1 AS canonical
FROM v
"""
)


def customer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: first and last dated order, order count, sales and revenue."""
    return kpis.customer_activity(silver(spark, data_dir))


CUSTOMER_ACTIVITY_SQL = with_silver(
    """
SELECT customer_id, min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       CAST(count(*) AS BIGINT) AS orders, sum(sales) AS total_sales, sum(revenue) AS total_revenue
FROM silver WHERE customer_id IS NOT NULL GROUP BY customer_id
"""
)
