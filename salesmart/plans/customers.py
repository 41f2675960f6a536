"""Customer jobs over the feed: cohorts, scores and churn."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmart.operators import customers
from salesmart.plans.reports import silver, with_silver


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of each month's new customers order again in each later month."""
    return customers.cohort_retention(silver(spark, data_dir))


CUSTOMER_COHORT_RETENTION_SQL = with_silver(
    """
, months AS (SELECT DISTINCT customer_id, date_trunc('month', order_date)::DATE AS m FROM silver WHERE order_date IS NOT NULL AND customer_id IS NOT NULL),
firsts AS (SELECT customer_id, min(m) AS cohort_month FROM months GROUP BY customer_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_customers FROM firsts GROUP BY cohort_month)
SELECT cohort_month, CAST(date_diff('month', cohort_month, m) AS INTEGER) AS months_since, cohort_customers,
       count(*) AS active_customers, 100.0::DOUBLE * count(*) / cohort_customers AS retention_pct
FROM months JOIN firsts USING (customer_id) JOIN sizes USING (cohort_month)
GROUP BY cohort_month, m, cohort_customers
"""
)


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency and revenue scores of every customer, as a basis for segments."""
    return customers.rfm_scores(silver(spark, data_dir))


CUSTOMER_RFM_SCORES_SQL = with_silver(
    """
, c AS (
    SELECT customer_id, CAST((SELECT max(order_date) FROM silver WHERE customer_id IS NOT NULL) - max(order_date) AS INTEGER) AS recency_days,
           count(*) AS orders, CAST(sum(revenue) AS DECIMAL(28,2)) AS revenue
    FROM silver WHERE order_date IS NOT NULL AND customer_id IS NOT NULL GROUP BY customer_id
)
SELECT *,
    CAST(1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
    CAST(1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
    CAST(1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER () AS INTEGER) AS monetary_score
FROM c
"""
)


def customer_churn_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability of each customer placing no order in 90 days, with the outcome."""
    return customers.churn_prediction(silver(spark, data_dir))
