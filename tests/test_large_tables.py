"""What keeps jobs over large tables small: whole rows are shuffled no more than needed."""

import pytest

from salesmart.operators.audit import duplicate_orders_audit
from salesmart.operators.dedup import dedup_orders
from salesmart.operators.merge import merge_cleaned
from salesmart.operators.silver import silver_with_lineage
from salesmart.plans.backfill import US_DATE, backfill_dates
from salesmart.plans.consolidation import consolidated_silver
from tests.rows import feed_df, feed_rows
from tests.test_consolidation import landed_df
from tests.test_plans import plan


def test_large_delivery_leaves_silver_rows_where_they_are(spark):
    rows = feed_rows()
    silver = silver_with_lineage(feed_df(spark, [rows[1], *rows[3:]]))
    delivery = silver_with_lineage(feed_df(spark, [rows[0], rows[2], rows[3], rows[-1]]))
    merged = merge_cleaned(silver, delivery.localCheckpoint(), max_broadcast_keys=1)
    everything = silver_with_lineage(feed_df(spark, rows))
    assert sorted(map(tuple, merged.collect()), key=repr) == sorted(map(tuple, everything.collect()), key=repr)

    written = silver.localCheckpoint()
    assert "Exchange hashpartitioning" not in plan(merge_cleaned(written, delivery, max_broadcast_keys=1))


def test_backfill_leaves_dated_rows_where_they_are(spark):
    feed = feed_df(spark)
    filled = backfill_dates(silver_with_lineage(feed).localCheckpoint(), feed, US_DATE)
    assert filled.count() == 9
    # Dated rows come first in the union, right from where they are stored.
    dated = plan(filled).split("\n   +- ")[0]
    assert "Union" in dated and "isnotnull(order_date" in dated and "Exchange" not in dated


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def steps_before_shuffle(ran: str) -> list[str]:
    """What a plan does with the rows of its scans before their first exchange."""
    lines = [(len(line) - len(line.lstrip(" :+-")), line.lstrip(" :+-")) for line in ran.splitlines()]
    steps = []
    for i, (depth, name) in enumerate(lines):
        if "Scan ExistingRDD" in name:
            for above, step in reversed(lines[:i]):
                if above < depth:
                    depth = above
                    if "Exchange" in step:
                        break
                    steps.append(step)
    return steps


@pytest.mark.parametrize("job", [dedup_orders, duplicate_orders_audit, lambda feed: consolidated_silver([feed], landed_df(feed.sparkSession))],
                         ids=["dedup", "audit", "all_sources"])
def test_whole_records_are_sorted_only_after_the_shuffle(spark, job):
    df = job(feed_df(spark))
    assert df.count() and df.collect()
    steps = steps_before_shuffle(plan(df).split("== Initial Plan ==")[0])
    assert steps and not [step for step in steps if "Sort" in step or "WindowGroupLimit" in step]


@pytest.mark.parametrize("crowded", [0, 1, 2])
def test_orders_with_very_many_records_give_the_same_rows(spark, crowded):
    feed = feed_df(spark).repartition(5, "src_row")
    kept = rows_of(dedup_orders(feed, crowded=crowded))
    assert kept == rows_of(dedup_orders(feed)) and len(kept) == 9
    assert {r[0]: r[1] for r in kept} == {1: "C1", 2: "C1", 3: "C2", 4: "C2", 5: "C3", 6: None, 7: "C4", 8: "c4 ", None: "C5"}
    repeated = rows_of(duplicate_orders_audit(feed, crowded=crowded))
    assert repeated == rows_of(duplicate_orders_audit(feed)) and {r[0]: r[1:3] for r in repeated} == {1: (2, 2), 8: (2, 1), None: (2, 2)}
