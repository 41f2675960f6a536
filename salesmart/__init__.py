"""salesmart: a Spark-native retail sales lakehouse.

Raw point-of-sale records (a Parquet feed or landed CSV files) flow through three
layers:

* bronze  - the raw records, untouched, stamped with a load time;
* silver  - one row per order (first arrival wins), typed, defaulted and enriched
            with revenue and a value segment;
* gold    - a star schema (fact table plus customer, product, region and date
            dimensions) and business KPIs, published only after quality gates pass.

Every transformation is a plain ``DataFrame -> DataFrame`` function built from
Spark's own expressions, so Catalyst plans, prunes and pushes down the whole job.
"""

# Bumped whenever a cleaning or dedup rule changes: streaming state and landed
# outputs are kept per version, so a new rule set never resumes old state.
__version__ = "0.3.0"

__all__ = ["schemas", "__version__"]
