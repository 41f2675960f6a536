"""Customer analysis from silver: cohorts, recency-frequency-revenue scores, and the risk of losing a customer.

All take dated orders of known customers; customer ids compare exactly.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.sources.shared import stored


def dated_orders(silver: DataFrame) -> DataFrame:
    return silver.where("order_date IS NOT NULL AND customer_id IS NOT NULL")


def cohort_retention(silver: DataFrame) -> DataFrame:
    """For the customers first seen in each month, how many ordered in each month since.

    A customer's months are made distinct before the shuffle, so one with very many orders counts as
    a few rows.
    """
    months = dated_orders(silver).select("customer_id", F.trunc("order_date", "month").alias("month")).distinct()
    first = F.min("month").over(Window.partitionBy("customer_id"))
    since = F.months_between("month", "cohort_month").cast("int")
    active = months.withColumn("cohort_month", first).groupBy("cohort_month", since.alias("months_since")).agg(F.count("*").alias("active_customers"))
    whole = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return active.withColumn("cohort_customers", whole).select(
        "cohort_month", "months_since", "cohort_customers", "active_customers",
        (F.lit(100.0) * F.col("active_customers") / F.col("cohort_customers")).alias("retention_pct"),
    )


def quintile_limits(values: DataFrame, measures: list[str]) -> dict[str, list]:
    """For each measure the values at one to four fifths of all rows, in ascending order.

    A row is in a higher fifth if its value is above such a limit. Equal values are counted first.
    They are then sorted across the cluster; positions follow from the rows in each part and in the
    parts before it, so no task sorts all of them.
    """
    n = values.count()
    places = [-(-k * n // 5) for k in range(1, 5)]
    stacked = F.inline(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("decimal(28,2)").alias("value")) for m in measures]))
    counted = values.select(stacked).groupBy("measure", "value").agg(F.count("*").alias("rows"))
    part = counted.repartitionByRange("measure", "value").withColumn("part", F.spark_partition_id())
    part = stored(part, "value-counts")
    before = F.sum("rows").over(Window.partitionBy("measure").orderBy("part")) - F.col("rows")
    starts = part.groupBy("measure", "part").agg(F.sum("rows").alias("rows")).select("measure", "part", before.alias("before"))
    upto = F.col("before") + F.sum("rows").over(Window.partitionBy("measure", "part").orderBy("value"))
    placed = part.join(starts, ["measure", "part"]).withColumn("upto", upto)
    found = placed.groupBy("measure").agg(*[F.min(F.when(F.col("upto") >= p, F.col("value"))).alias(str(k)) for k, p in enumerate(places)])
    return {r["measure"]: list(r)[1:] for r in found.collect()}


def rfm_scores(silver: DataFrame, as_of: date | None = None) -> DataFrame:
    """Recency, frequency and revenue of every customer, each with a score from 1 (worst) to 5.

    The score is one more than the number of whole fifths of all customers that are strictly worse,
    so equal values share it. ``as_of`` is the latest order date by default.
    """
    orders = dated_orders(silver)
    as_of = as_of or orders.agg(F.max("order_date")).first()[0]
    customers = stored(orders.groupBy("customer_id").agg(
        F.datediff(F.lit(as_of).cast("date"), F.max("order_date")).alias("recency_days"),
        F.count("*").alias("orders"), F.sum("revenue").cast("decimal(28,2)").alias("revenue"),
    ).withColumn("freshness", -F.col("recency_days")), "customers")
    limits = quintile_limits(customers, ["freshness", "orders", "revenue"])

    def score(measure: str) -> Column:
        above = (F.when(F.col(measure) > F.lit(x), 1).otherwise(0) for x in limits.get(measure, []))
        return sum(above, F.lit(1)).cast("int")

    return customers.select("customer_id", "recency_days", "orders", "revenue", score("freshness").alias("recency_score"),
                            score("orders").alias("frequency_score"), score("revenue").alias("monetary_score"))


#: Days before the cutoff whose orders are counted apart.
SPANS = (30, 90, 180, 365)
FEATURES = ["since_last", "since_first", "rate", "gap", "mean_revenue", *[f"orders_{d}" for d in SPANS]]


def customer_features(orders: DataFrame, cutoff: date) -> DataFrame:
    """What is known of each customer at the end of ``cutoff``, from orders up to that day."""
    day = F.lit(cutoff).cast("date")
    ago = F.datediff(day, "order_date")
    known = orders.where(F.col("order_date") <= day).groupBy("customer_id").agg(
        F.min(ago).alias("last"), F.max(ago).alias("first"), F.count("*").alias("n"), F.sum("revenue").cast("double").alias("revenue"),
        *[F.log1p(F.count_if(ago < d)).alias(f"orders_{d}") for d in SPANS],
    )
    rate = F.col("n") / (F.col("first") + 30)
    return known.select(
        "customer_id", F.log1p("last").alias("since_last"), F.log1p("first").alias("since_first"), F.log(rate).alias("rate"),
        # How long the customer has been away, in usual gaps between orders.
        F.log1p(F.col("last") * rate).alias("gap"), (F.signum("revenue") * F.log1p(F.abs("revenue") / F.col("n"))).alias("mean_revenue"),
        *[f"orders_{d}" for d in SPANS],
    )


def with_outcome(features: DataFrame, orders: DataFrame, cutoff: date, days: int) -> DataFrame:
    """Adds ``churned``: no order in the ``days`` after ``cutoff``."""
    later = orders.where((F.col("order_date") > F.lit(cutoff)) & (F.col("order_date") <= F.lit(cutoff + timedelta(days=days))))
    stayed = later.select("customer_id").distinct().withColumn("stayed", F.lit(True))
    return features.join(stayed, "customer_id", "left").withColumn("churned", F.col("stayed").isNull()).drop("stayed")


def churn_prediction(silver: DataFrame, cutoff: date | None = None, days: int = 90, rounds: int = 3) -> DataFrame:
    """The probability that a customer places no order in the ``days`` after ``cutoff``, and whether that came true.

    The model learns from the past alone: it sees the customers as they were ``days`` before the
    cutoff, and in steps of 30 days before that (``rounds`` in all), with the outcome known by then.
    By default the cutoff lies ``days`` before the latest order. Without past customers of both
    outcomes, the probability is the share of those who left (a half if there are none).
    """
    orders = stored(dated_orders(silver).select("customer_id", "order_date", "revenue"), "dated-orders")
    if cutoff is None:
        latest = orders.agg(F.max("order_date")).first()[0]
        cutoff = (latest or date(1970, 4, 1)) - timedelta(days=days)
    past = orders.where(F.col("order_date") <= F.lit(cutoff))
    learned = None
    for k in range(rounds):
        then = cutoff - timedelta(days=days + 30 * k)
        seen = with_outcome(customer_features(past, then), past, then, days)
        learned = seen if learned is None else learned.unionByName(seen)
    learned = stored(learned.withColumn("label", F.col("churned").cast("double")), "past-customers")
    now = with_outcome(customer_features(past, cutoff), orders, cutoff, days)
    left, n = learned.agg(F.sum("label"), F.count("*")).first()
    if not left or left == n:
        return now.select("customer_id", F.lit(left / n if n else 0.5).alias("churn_probability"), "churned")
    model = LogisticRegression(regParam=1e-3).fit(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(learned))
    weighted = sum((F.col(c) * w for c, w in zip(FEATURES, model.coefficients.tolist())), F.lit(model.intercept))
    return now.select("customer_id", (1 / (1 + F.exp(-weighted))).alias("churn_probability"), "churned")
