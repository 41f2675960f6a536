"""Dedup, silver and the regional KPIs against a plain-Python computation on random feeds."""

import random
import re
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest

from salesmart.operators import kpis
from salesmart.operators.dedup import dedup_orders
from salesmart.operators.silver import silver_with_lineage
from tests.rows import T0, feed_df


def random_feed(seed, n=400):
    """Made up for the test: a dirty feed with repeated ids, identical copies and ties in time."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        if rows and rnd.random() < 0.1:
            rows.append(rnd.choice(rows))  # an identical copy of an earlier record
            continue
        rows.append((
            rnd.choice([None, *range(40)]),
            rnd.choice(["C1", "C2", "c1 ", None, "C3"]),
            f"P{rnd.randint(1, 4)}",
            rnd.choice(["West", " West ", "NA", None]),
            rnd.choice(["2026-01-05", "2026-02-30", "", None, "2025-12-31"]),
            rnd.choice(["1", "2.5", "", "two", None]),
            rnd.choice(["500", "500.005", "1000.01", "-7", "NaN", None, "1e3"]),
            rnd.choice(["5", "-1.255", "", None]),
            "cat", "sub",
            rnd.choice(["a.csv", "b.csv"]),
            rnd.randint(1, 30),
            T0 + timedelta(hours=rnd.randint(0, 5)),
        ))
    # Records with the same file and line must be copies: keep the first of each.
    seen, out = {}, []
    for r in rows:
        key = (r[10], r[11])
        if key not in seen or seen[key] == r:
            seen.setdefault(key, r)
            out.append(r)
    return out


def money(text, default):
    if text is not None and re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text):
        return Decimal(text).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return Decimal(default).quantize(Decimal("0.01"))


def python_silver(rows):
    first = {}
    for r in sorted(rows, key=lambda r: (r[12], r[10], r[11])):
        first.setdefault(r[0], r)
    out = {}
    for oid, r in first.items():
        q, s, p = money(r[5], 1), money(r[6], 0), money(r[7], 0)
        try:
            d = date.fromisoformat(r[4]) if r[4] and re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", r[4]) else None
        except ValueError:
            d = None
        seg = "High Value" if s > 1000 else "Medium Value" if s > 500 else "Low Value"
        rev = (s * q).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        out[oid] = (r[1], r[3], d, q, s, p, rev, seg)
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_silver_matches_python(spark, seed):
    rows = random_feed(seed)
    want = python_silver(rows)
    got = {
        r["order_id"]: (r["customer_id"], r["region"], r["order_date"], r["quantity"], r["sales"], r["profit"],
                        r["revenue"], r["customer_segment"])
        for r in silver_with_lineage(feed_df(spark, rows)).collect()
    }
    assert got == want
    assert dedup_orders(feed_df(spark, rows)).count() == len(want)


@pytest.mark.parametrize("seed", [4, 5])
def test_kpi_dashboard_matches_python(spark, seed):
    rows = random_feed(seed)
    silver = python_silver(rows)
    want = {}
    for cust, region, _, _, sales, profit, _, _ in silver.values():
        w = want.setdefault(region, [Decimal(0), Decimal(0), 0, set()])
        w[0] += sales
        w[1] += profit
        w[2] += 1
        if cust is not None:
            w[3].add(cust)
    got = {r["region"]: r for r in kpis.kpi_dashboard(silver_with_lineage(feed_df(spark, rows))).collect()}
    assert set(got) == set(want)
    for region, (total, profit, n, customers) in want.items():
        assert got[region]["total_sales"] == total
        assert got[region]["avg_profit"] == float(profit) / n
        assert got[region]["unique_customers"] == len(customers)
