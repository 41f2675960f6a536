"""Gold KPIs computed from silver.

Every KPI is a grouped aggregate that Spark runs with partial (map-side)
aggregation, so a hot group such as a dominant region or the guest customer is
reduced before the shuffle. Sums stay exact decimals; a mean or ratio is the
exact decimal sum cast to double and then divided, so results do not depend on
row order. A ratio whose denominator is zero is null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.operators.dimensions import date_parts


def _ratio(num: Column, den: Column, scale: float = 1.0) -> Column:
    """scale x num / den as double; null when den is null or zero."""
    n = num.cast("double")
    if scale != 1.0:
        n = F.lit(float(scale)) * n
    return F.when(den != 0, n / den.cast("double"))


def regional_measures(silver: DataFrame, by: Sequence[str] = ("region",), *more: Column) -> DataFrame:
    """total_sales, avg_profit and exact unique_customers per group (null is a group)."""
    return silver.groupBy(*by).agg(
        F.sum("sales").alias("total_sales"),
        _ratio(F.sum("profit"), F.count(F.lit(1))).alias("avg_profit"),
        F.count_distinct("customer_id").alias("unique_customers"),
        *more,
    )


def kpi_dashboard(silver: DataFrame, drop_null_region: bool = False) -> DataFrame:
    """The regional KPI table: one row per region value, null region its own row.

    Region text compares exactly (' Pacific ' and 'Pacific' are two groups).
    total_sales sums sales (not revenue); avg_profit includes defaulted zeros;
    unique_customers is an exact distinct count and is not additive.
    """
    src = silver.where(F.col("region").isNotNull()) if drop_null_region else silver
    return regional_measures(src, ("region",))


def kpi_dashboard_canonical(silver: DataFrame) -> DataFrame:
    """The regional KPI table with one row per region, however its text is written.

    Texts that differ only in case or in white space around them are one region, named by its most
    frequent spelling (ties: the lowest by code point). Empty text and NA mean no region.
    """
    spelling = F.regexp_replace("region", r"^[\s\p{Z}]+|[\s\p{Z}]+$", "")
    folded = F.lower(spelling)
    known = silver.withColumns({"region_key": F.when(~folded.isin("", "na"), folded), "spelling": F.when(~folded.isin("", "na"), spelling)})
    named = regional_measures(known, ("region_key",), F.mode("spelling", True).alias("region"))
    return named.select("region", "total_sales", "avg_profit", "unique_customers")


def total_sales(silver: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum of sales and number of orders, overall or per group."""
    return silver.groupBy(*by).agg(
        F.sum("sales").alias("total_sales"), F.count(F.lit(1)).alias("orders")
    )


def repeat_customer_pct(silver: DataFrame, by: Sequence[str] = (), min_orders: int = 2) -> DataFrame:
    """Share of customers with at least ``min_orders`` orders in the group.

    Two aggregation levels: orders per (group, customer), then customers per
    group. Rows without a customer count toward no customer, but keep their group.
    """
    by = list(by)
    per_customer = silver.groupBy(*by, "customer_id").agg(F.count(F.lit(1)).alias("n"))
    out = per_customer.groupBy(*by).agg(
        F.count("customer_id").alias("customers"),
        F.count_if(F.col("customer_id").isNotNull() & (F.col("n") >= min_orders)).alias("repeat_customers"),
    )
    out = out.withColumn(
        "repeat_customer_pct", _ratio(F.col("repeat_customers"), F.col("customers"), 100.0)
    )
    return out


def avg_basket_size(silver: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Units per order: sum(quantity) / number of orders."""
    return silver.groupBy(*by).agg(
        F.sum("quantity").alias("units"),
        F.count(F.lit(1)).alias("orders"),
    ).withColumn("avg_basket_size", _ratio(F.col("units"), F.col("orders")))


def revenue_per_order(silver: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """sum(revenue) / number of orders."""
    return silver.groupBy(*by).agg(
        F.sum("revenue").alias("total_revenue"),
        F.count(F.lit(1)).alias("orders"),
    ).withColumn("revenue_per_order", _ratio(F.col("total_revenue"), F.col("orders")))


def region_profitability(silver: DataFrame, by: Sequence[str] = ("region",)) -> DataFrame:
    """Total sales, total profit and margin = profit / sales per group."""
    return silver.groupBy(*by).agg(
        F.sum("sales").alias("total_sales"),
        F.sum("profit").alias("total_profit"),
    ).withColumn("margin", _ratio(F.col("total_profit"), F.col("total_sales")))


def segment_summary(silver: DataFrame) -> DataFrame:
    """Orders, distinct customers and revenue per transaction value segment."""
    return silver.groupBy("customer_segment").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct("customer_id").alias("customers"),
        F.sum("revenue").alias("total_revenue"),
    )


def unique_customers_approx(silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per region.

    Fixed-size sketches are merged instead of shuffling every distinct
    (region, customer) pair, which is what makes it cheap on very large feeds.
    """
    return silver.groupBy("region").agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("unique_customers_est")
    )


def region_sales_share(silver: DataFrame) -> DataFrame:
    """Each region's sales and its percentage of all sales.

    The grand total is a window over the per-region aggregate, which holds one
    row per region value, so the single-partition step sees only a few rows.
    """
    per_region = silver.groupBy("region").agg(F.sum("sales").alias("total_sales"))
    grand = F.sum("total_sales").over(Window.partitionBy())
    return per_region.withColumn("share_pct", _ratio(F.col("total_sales"), grand, 100.0))


def _period_growth(silver: DataFrame, period_col: str, months: int) -> DataFrame:
    dated = silver.where(F.col("order_date").isNotNull())
    unit = "month" if months == 1 else "quarter"
    per = dated.groupBy("region", F.trunc("order_date", unit).alias(period_col)).agg(
        F.sum("sales").alias("total_sales")
    )
    w = Window.partitionBy("region").orderBy(period_col)
    prev_period = F.lag(period_col).over(w)
    prev_total = F.lag("total_sales").over(w)
    out = per.withColumn(
        "prev_sales",
        F.when(prev_period == F.add_months(F.col(period_col), -months), prev_total),
    )
    diff = F.col("total_sales") - F.col("prev_sales")
    return out.withColumn("growth_pct", _ratio(diff, F.col("prev_sales"), 100.0))


def regional_growth(silver: DataFrame) -> DataFrame:
    """Month-over-month sales growth per region over dated rows.

    prev_sales is the same region's total of the immediately preceding calendar
    month (null if that month has no row). The window runs over the per-month
    aggregate, a few rows per region.
    """
    return _period_growth(silver, "month", 1)


def regional_growth_quarterly(silver: DataFrame) -> DataFrame:
    """Quarter-over-quarter sales growth per region over dated rows."""
    return _period_growth(silver, "quarter_start", 3)


def _margin_table(silver: DataFrame, by: Sequence[str]) -> DataFrame:
    per = (
        silver.where(F.col("product_id").isNotNull())
        .groupBy(*by, "product_id")
        .agg(F.sum("sales").alias("total_sales"), F.sum("profit").alias("total_profit"))
        .where(F.col("total_sales") > 0)
    )
    # Ranking compares exact ratios by long division in cents: the whole part, then
    # twelve decimals at a time. Two different ratios of amounts under 10^20 cents
    # differ within the first forty decimals. The reported margin is a double.
    per = per.withColumns({
        "_of": F.expr("cast(total_sales * 100 as decimal(38,0))"), "_left": F.expr("cast(total_profit * 100 as decimal(38,0))"),
    })
    digits = []
    for i in range(5):
        digits.append(f"_q{i}")
        per = per.withColumn(f"_q{i}", F.expr("_left div _of - if(_left % _of < 0, 1, 0)"))
        per = per.withColumn("_left", F.expr("cast(pmod(_left, _of) * 1000000000000 as decimal(38,0))"))
    return per.withColumn("_margin_key", F.struct(*digits)).withColumn(
        "margin", _ratio(F.col("total_profit"), F.col("total_sales"))
    )


def top_product_margin(silver: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` products by profit margin among products with positive sales.

    Ties go to the smaller product_id. The top-k is a ``TakeOrderedAndProject``:
    each task keeps its own best k, so only k rows per task reach the final merge.
    """
    per = _margin_table(silver, [])
    top = per.orderBy(F.col("_margin_key").desc(), F.col("product_id").asc()).limit(k)
    w = Window.orderBy(F.col("_margin_key").desc(), F.col("product_id").asc())
    return top.withColumn("rank", F.row_number().over(w)).select(
        "rank", "product_id", "total_sales", "total_profit", "margin"
    )


def top_product_margin_by_region(silver: DataFrame, k: int = 5) -> DataFrame:
    """Per region, the top ``k`` products by profit margin (ties by product_id).

    ``row_number() <= k`` is planned with a partial window-group limit before the
    shuffle, so a region with many products sends at most k rows per task.
    """
    per = _margin_table(silver, ["region"])
    w = Window.partitionBy("region").orderBy(F.col("_margin_key").desc(), F.col("product_id").asc())
    return (
        per.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("region", "rank", "product_id", "total_sales", "total_profit", "margin")
    )


def churn_risk(silver: DataFrame, as_of=None, days: tuple[int, int] = (30, 90)) -> DataFrame:
    """Churn risk band per customer from the days since the last dated order.

    ``as_of`` defaults to the latest order date in silver, evaluated as a scalar
    subquery (one value), never by collecting rows. Over days[1] days is High,
    over days[0] Medium, else Low. Customers with only undated orders are absent.
    """
    # Rows without a customer form one group here, so that the latest date of
    # all silver rows is the maximum over this aggregate; the as-of date is a
    # scalar subquery over it, evaluated once and used as a constant. Over a
    # written silver table this is one cheap extra scan; over a lazy silver it
    # repeats the deduplication, which is why jobs read the written table.
    dated = silver.where(F.col("order_date").isNotNull())
    per_customer = dated.groupBy("customer_id").agg(F.max("order_date").alias("last_order_date"))
    if as_of is None:
        ref = per_customer.select(F.max("last_order_date")).scalar()
    else:
        ref = F.lit(as_of).cast("date")
    last = per_customer.where(F.col("customer_id").isNotNull())
    since = F.datediff(ref, F.col("last_order_date"))
    medium, high = days
    return last.withColumn("days_since", since.cast("int")).withColumn(
        "churn_risk",
        F.when(F.col("days_since") > high, F.lit("High"))
        .when(F.col("days_since") > medium, F.lit("Medium"))
        .otherwise(F.lit("Low")),
    )


def churn_risk_mix(silver: DataFrame, as_of=None) -> DataFrame:
    """Number of customers in each churn risk band."""
    return churn_risk(silver, as_of).groupBy("churn_risk").agg(F.count(F.lit(1)).alias("customers"))


def sales_by_month(silver: DataFrame) -> DataFrame:
    """Regional dashboard measures per calendar month of dated rows."""
    dated = silver.where(F.col("order_date").isNotNull())
    return dated.groupBy(
        "region",
        F.year("order_date").alias("year"),
        F.month("order_date").alias("month"),
    ).agg(
        F.sum("sales").alias("total_sales"),
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct("customer_id").alias("unique_customers"),
    )


def sales_by_category(silver: DataFrame) -> DataFrame:
    """Sales, profit, revenue and orders per (category, sub_category)."""
    return silver.groupBy("category", "sub_category").agg(
        F.sum("sales").alias("total_sales"),
        F.sum("profit").alias("total_profit"),
        F.sum("revenue").alias("total_revenue"),
        F.count(F.lit(1)).alias("orders"),
    )


def daily_sales(silver: DataFrame) -> DataFrame:
    """Sales and orders per observed order date, with the date parts."""
    per_day = silver.groupBy("order_date").agg(
        F.sum("sales").alias("total_sales"), F.count(F.lit(1)).alias("orders")
    )
    return date_parts(per_day).select(
        "order_date", "year", "month", "day", "quarter", "total_sales", "orders"
    )


def customer_activity(silver: DataFrame) -> DataFrame:
    """Per customer: first and last dated order, orders, sales and revenue.

    One row per non-null customer_id (compared exactly). Undated orders count
    toward orders and totals but not toward the dates. One partial aggregation,
    so the guest customer is reduced on the map side.
    """
    return (
        silver.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
            F.count(F.lit(1)).alias("orders"),
            F.sum("sales").alias("total_sales"),
            F.sum("revenue").alias("total_revenue"),
        )
    )
