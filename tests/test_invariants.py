"""Invariants over the sf0.01 tables: allocation conserves contract MRR,
periods are unique per subscription, the overlap filter equals the anti join,
and results do not depend on the number of shuffle partitions."""

import calendar
import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from mrrkit.operators import contracted, periods, self_serve
from mrrkit.plans import builders
from mrrkit.sources.tables import Sources


def test_support_allocation_conserves_contract_mrr(spark, sf001):
    lines = builders.contract_lines_of(Sources(spark, sf001))
    totals = defaultdict(lambda: [0.0, 0.0])
    for r in lines.collect():
        if r["line_mrr"] is None or r["product_type"] is None:
            continue
        totals[r["contract_id"]][0 if r["product_type"] == "Support" else 1] += r["line_mrr"]
    allocated = defaultdict(float)
    for r in contracted.support_allocation(lines).collect():
        if r["allocated_mrr"] is not None:
            allocated[r["contract_id"]] += r["allocated_mrr"]
    checked = 0
    for cid, (support, other) in totals.items():
        if other > 0:
            assert allocated[cid] == pytest.approx(support + other, rel=1e-9)
            checked += 1
    assert checked > 0


def test_periods_unique_per_subscription(spark, sf001):
    p = builders.periods_of(Sources(spark, sf001))
    assert p.count() == p.select("subscription_id").distinct().count()


def test_span_filter_equals_anti_join(spark, sf001):
    src = Sources(spark, sf001)
    spans = builders.periods_of(src)
    fused = periods.drop_contracted(builders.billing_lines_of(src, periods_df=spans), 3)
    anti = periods.exclude_contracted(builders.billing_lines_of(src), spans, 3)
    assert fused.exceptAll(anti).count() == 0 and anti.exceptAll(fused).count() == 0


def test_results_do_not_depend_on_partition_count(spark, sf001):
    from compare import bag_diff

    src = Sources(spark, sf001)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = builders.self_serve_rows_of(src).collect()
        c_one = builders.contracted_rows_of(src, "2024-12-31").collect()
        spark.conf.set("spark.sql.shuffle.partitions", "7")
        seven = builders.self_serve_rows_of(src).collect()
        c_seven = builders.contracted_rows_of(src, "2024-12-31").collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert bag_diff(one, seven) is None
    assert bag_diff(c_one, c_seven) is None


def covered_months(start, end, n):
    """Brute force: months k in 0..n-1 whose date (start + k months, clamped
    to the month's last day) is before end."""
    kept = 0
    for k in range(n):
        y, m = divmod(start.month - 1 + k, 12)
        year, month = start.year + y, m + 1
        day = min(start.day, calendar.monthrange(year, month)[1])
        if end is not None and dt.date(year, month, day) < end:
            kept += 1
    return kept


def test_expansion_rows_match_covered_months(spark, sf001):
    lines = builders.line_mrr_of(Sources(spark, sf001))
    expected = 0
    for r in lines.select("period_start", "period_end", "recurring_interval", "interval_count").collect():
        n = r["interval_count"] * (12 if r["recurring_interval"] == "year" else 1)
        end = r["period_end"].date() if r["period_end"] is not None else None
        expected += covered_months(r["period_start"].date(), end, n)
    assert self_serve.expand_months(lines).count() == expected > 0
