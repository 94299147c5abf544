"""The sales forecast against a direct least-squares fit with weekday residuals."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np

from folders import DATA_DIR
from oracle import duckdb_frame
from vitrine import jobs
from vitrine.reference_sql import reference_sql


def test_forecast_equals_trend_plus_weekday_effect(spark):
    root = f"{DATA_DIR}/sf0.01"
    daily = duckdb_frame(reference_sql("daily_sales"), root).dropna()
    days = [date.fromisoformat(d) for d in daily["day"]]
    x = np.array([(d - date(2016, 9, 4)).days for d in days], dtype=float)
    y = daily["revenue"].astype(float).to_numpy()
    slope, intercept = np.polyfit(x, y, 1)
    residual = y - (intercept + slope * x)
    effect = {}
    for d, r in zip(days, residual):
        effect.setdefault(d.isoweekday() % 7, []).append(r)
    got = jobs.sales_forecast(spark, root).collect()
    last = max(date.fromisoformat(d) for d in duckdb_frame(reference_sql("daily_sales"), root)["day"])
    assert [r.day for r in got] == [(last + timedelta(days=i)).isoformat() for i in range(1, 31)]
    for row in got:
        d = date.fromisoformat(row.day)
        xd = (d - date(2016, 9, 4)).days
        want = intercept + slope * xd + np.mean(effect.get(d.isoweekday() % 7, [0.0]))
        assert abs(row.forecast_revenue - want) <= 1e-6 * max(1.0, abs(want))
