"""The trend forecast reproduces an exactly linear series and matches a
least-squares fit computed directly with numpy on the real series."""

import datetime as dt

import numpy as np
import pytest

from mrrkit.operators import reports
from mrrkit.plans import builders
from mrrkit.sources.tables import Sources


def months(start_year, start_month, n):
    out = []
    y, m = start_year, start_month
    for _ in range(n):
        out.append(dt.date(y, m, 1))
        m += 1
        if m == 13:
            y, m = y + 1, 1
    return out


def test_linear_series_round_trip(spark):
    ms = months(2022, 1, 36)
    rows = [(m, "self_serve", 1000.0 + 25.0 * i) for i, m in enumerate(ms)]
    df = spark.createDataFrame(rows, "month date, channel string, mrr double")
    got = sorted(reports.mrr_forecast(df, dt.date(2024, 12, 31)).collect(), key=lambda r: r["month"])
    assert [r["month"] for r in got] == months(2025, 1, 12)
    assert [r["forecast_mrr"] for r in got] == pytest.approx([1000.0 + 25.0 * (36 + k) for k in range(12)])
    assert {r["fitted_months"] for r in got} == {36}


def test_matches_numpy_least_squares(spark, sf001):
    as_of = dt.date(2024, 12, 31)
    src = Sources(spark, sf001)
    monthly = reports.mrr_by_month_channel(builders.contracted_rows_of(src, as_of), builders.self_serve_rows_of(src))
    hist = [r for r in monthly.collect() if r["month"] <= dt.date(2024, 12, 1)]
    got = {(r["channel"], r["month"]): r["forecast_mrr"] for r in reports.mrr_forecast(monthly, as_of).collect()}
    for channel in {r["channel"] for r in hist}:
        pts = [(r["month"].year * 12 + r["month"].month, r["mrr"]) for r in hist if r["channel"] == channel]
        t, y = np.array([p[0] for p in pts], float), np.array([p[1] for p in pts], float)
        b, a = np.polyfit(t, y, 1, w=np.sqrt(0.5 ** ((2024 * 12 + 12 - t) / 18)))
        for k, m in enumerate(months(2025, 1, 12), start=1):
            assert got[(channel, m)] == pytest.approx(max(0.0, a + b * (2024 * 12 + 12 + k)), rel=1e-6, abs=1e-3)
