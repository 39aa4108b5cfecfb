"""Worked cases of contracted MRR with as_of 2024-06-15. Ids and names are
made up for the tests."""

import pytest
from world import D, World, ts

from mrrkit.operators import contracted as C
from mrrkit.plans import builders

AS_OF = D(2024, 6, 15)
MONTHS = [f"2024-0{m}-01" for m in range(1, 7)]


def crm_world(spark, contracts):
    """contracts: list of (contract_id, effective_date, [(family, price, term)], deleted)."""
    w = World(spark)
    w.add("crm_accounts", account_id="acc_1", account_name="Acme", is_deleted=False, synced_at=ts(2024, 1, 1))
    for n, (cid, eff, lines, deleted) in enumerate(contracts):
        opp = f"opp_{n}"
        w.add("opportunities", opportunity_id=opp, account_id="acc_1", opportunity_name=f"Deal {n}",
              stage_name="Closed Won", type="New Business", synced_at=ts(2024, 1, 1))
        w.add("contracts", contract_id=cid, account_id="acc_1", opportunity_id=opp, subscription_id=f"sub_{n}",
              status="activated", contract_effective_date=eff, contract_term=12.0, contract_number=cid,
              synced_at=ts(2024, 1, 1))
        w.add("contract_records", contract_id=cid, is_deleted=deleted, synced_at=ts(2024, 1, 1))
        for k, (family, price, term) in enumerate(lines):
            w.add("opportunity_lines", line_id=f"{cid}_l{k}", opportunity_id=opp, product_family=family,
                  quantity=1.0, total_price=price, subscription_term=term, synced_at=ts(2024, 1, 1))
    return w


def series(w, zero_inactive=False, product="Chat"):
    rows = builders.contracted_rows_of(w.sources(), AS_OF, zero_inactive).collect()
    return [r["mrr"] for r in sorted(rows, key=lambda r: r["month_of"]) if r["product_type"] == product]


def test_support_spread_over_other_products(spark):
    w = crm_world(spark, [("c1", D(2024, 1, 1), [("Chat", 7200.0, 12.0), ("Feed", 4800.0, 12.0),
                                                  ("Support", 1200.0, 12.0)], False)])
    assert series(w) == [pytest.approx(660.0)] * 6
    assert series(w, product="Feed") == [pytest.approx(440.0)] * 6


@pytest.mark.parametrize("family", ["Support", None])
def test_only_support_or_untyped_lines_give_nothing(spark, family):
    w = crm_world(spark, [("c1", D(2024, 1, 1), [(family, 1200.0, 12.0)], False)])
    assert builders.contracted_rows_of(w.sources(), AS_OF).count() == 0


def test_expired_contract_keeps_reporting_unless_zeroed(spark):
    w = crm_world(spark, [("c1", D(2024, 1, 1), [("Chat", 300.0, 3.0)], False)])
    assert series(w) == [100.0] * 6
    assert series(w, zero_inactive=True) == [100.0, 100.0, 100.0, 0.0, 0.0, 0.0]


def test_future_contract_wins_the_gap(spark):
    w = crm_world(spark, [("c1", D(2024, 1, 1), [("Chat", 300.0, 3.0)], False),
                          ("c2", D(2024, 6, 1), [("Chat", 600.0, 3.0)], False)])
    assert series(w) == [100.0, 100.0, 100.0, 200.0, 200.0, 200.0]


@pytest.mark.parametrize("start, expected", [
    (D(2024, 3, 1), [100.0, 100.0, 200.0, 200.0, 100.0, 100.0]),
    (D(2024, 3, 15), [100.0, 100.0, 200.0, 200.0, 200.0, 100.0]),
])
def test_overlapping_contracts_replace(spark, start, expected):
    w = crm_world(spark, [("c1", D(2024, 1, 1), [("Chat", 1200.0, 12.0)], False),
                          ("c2", start, [("Chat", 400.0, 2.0)], False)])
    assert series(w) == expected


def test_tie_broken_by_later_end(spark):
    w = crm_world(spark, [("c1", D(2024, 1, 1), [("Chat", 1200.0, 12.0), ("Chat", 1200.0, 6.0)], False)])
    assert series(w) == [100.0] * 6


def test_null_term_reports_zero(spark):
    w = crm_world(spark, [("c1", D(2024, 1, 1), [("Chat", 1200.0, None)], False)])
    assert series(w) == [0.0] * 6


def test_zero_term_fails(spark):
    w = crm_world(spark, [("c1", D(2024, 1, 1), [("Chat", 1200.0, 0.0)], False)])
    with pytest.raises(Exception):
        builders.contracted_rows_of(w.sources(), AS_OF).collect()


def test_contract_after_as_of_gives_no_rows(spark):
    w = crm_world(spark, [("c1", D(2024, 9, 1), [("Chat", 1200.0, 12.0)], False)])
    assert builders.contracted_rows_of(w.sources(), AS_OF).count() == 0


def test_delete_flag_is_not_used(spark):
    w = crm_world(spark, [("c1", D(2024, 1, 1), [("Chat", 1200.0, 12.0)], True)])
    assert series(w) == [100.0] * 6


def test_months_are_strings_and_sorted_output(spark):
    w = crm_world(spark, [("c1", D(2024, 1, 1), [("Chat", 1200.0, 12.0), ("Feed", 600.0, 12.0)], False)])
    rows = C.sort_contracted(builders.contracted_rows_of(w.sources(), AS_OF)).collect()
    keys = [(r["account_name"], r["product_type"], r["month_of"]) for r in rows]
    assert keys == sorted(keys)
    assert [r["month_of"] for r in rows if r["product_type"] == "Chat"] == MONTHS


def test_stacked_adds_overlaps(spark):
    w = crm_world(spark, [("c1", D(2024, 1, 1), [("Chat", 1200.0, 12.0)], False),
                          ("c2", D(2024, 3, 1), [("Chat", 400.0, 2.0)], False)])
    rows = C.contracted_mrr_stacked(builders.summary_of(w.sources()), AS_OF).collect()
    got = [(r["mrr"], r["contracts"]) for r in sorted(rows, key=lambda r: r["month_of"])]
    assert got == [(100.0, 1), (100.0, 1), (300.0, 2), (300.0, 2), (100.0, 1), (100.0, 1)]


def test_grid_is_dense_and_unique(spark, sf001):
    from mrrkit.sources.tables import Sources

    rows = builders.contracted_rows_of(Sources(spark, sf001), D(2024, 12, 31)).collect()
    by_key = {}
    for r in rows:
        by_key.setdefault((r["account_id"], r["product_type"]), []).append(r["month_of"])
    for months in by_key.values():
        assert len(months) == len(set(months))
        ds = sorted(D.fromisoformat(m) for m in months)
        for a, b in zip(ds, ds[1:]):
            assert (b.year * 12 + b.month) - (a.year * 12 + a.month) == 1
        assert ds[-1] == D(2024, 12, 1)


def test_month_spine_covers_first_contract_to_as_of(spark):
    w = crm_world(spark, [("c1", D(2024, 3, 15), [("Chat", 1200.0, 12.0)], False),
                          ("c2", D(2024, 9, 1), [("Feed", 1200.0, 12.0)], False)])
    summary = builders.summary_of(w.sources())
    assert [r["month"] for r in C.month_spine(summary, AS_OF).orderBy("month").collect()] == [
        D(2024, 3, 1), D(2024, 4, 1), D(2024, 5, 1), D(2024, 6, 1)]
    assert C.month_spine(summary, D(2024, 1, 1)).count() == 0
