"""Plan shape of the main jobs: no cartesian products or nested-loop joins,
no Python evaluation, and filters pushed into the Parquet scans."""

import pytest

from mrrkit.plans import billing, crm, revenue

JOBS = {
    "contracted_periods": lambda s, d: crm.contracted_periods(s, d, publish=False),
    "self_serve_mrr": lambda s, d: billing.self_serve_mrr(s, d, publish=False),
    "contracted_mrr": lambda s, d: crm.contracted_mrr(s, d, "2024-12-31", publish=False),
    "subscription_audit": billing.subscription_audit,
    "mrr_waterfall": lambda s, d: revenue.mrr_waterfall(s, d, "2024-12-31"),
    "grace_period_sensitivity": billing.grace_period_sensitivity,
}
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def plan_text(df, capsys):
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_cartesian_or_python(name, spark, sf001, capsys):
    text = plan_text(JOBS[name](spark, sf001), capsys)
    for op in FORBIDDEN:
        assert op not in text, f"{name} plans {op}"


def test_line_filters_reach_the_scan(spark, sf001, capsys):
    text = plan_text(billing.self_serve_mrr(spark, sf001, publish=False), capsys)
    scans = [block for block in text.split("\n\n") if "invoice_lines.parquet" in block and "Scan parquet" in block]
    assert scans
    assert any("PushedFilters" in b and "EqualTo(type,subscription)" in b and "GreaterThan(amount,0)" in b
               for b in scans)
    assert all("description" not in b.split("ReadSchema")[-1] for b in scans)


def test_islands_shuffle_terms_only_after_merging_them(spark, sf001, capsys):
    crm.contracted_islands(spark, sf001).explain()
    above_terms = capsys.readouterr().out.split("Generate explode")[0]
    assert above_terms.count("Exchange") == 1
    assert "HashAggregate" in above_terms.split("Exchange")[1]
