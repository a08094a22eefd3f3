"""Time-series jobs checked against direct computations over the staged rows."""

import collections
import datetime as dt
import math
import random

import pandas as pd
import pytest
from airlake.plans import audits, reports
from airlake.schemas import POLLUTANTS


@pytest.fixture(scope="module")
def staged_pdf(spark, sf0001):
    df = reports.stage_readings(spark, sf0001).where("measurement_time IS NOT NULL")
    pdf = df.selectExpr("location", "unix_seconds(measurement_time) AS epoch", *POLLUTANTS).toPandas()
    return pdf


def test_gap_interpolation_brute_force(spark, sf0001, staged_pdf):
    pdf = staged_pdf.assign(hour=lambda d: d.epoch - d.epoch % 3600)
    hourly = pdf.groupby(["location", "hour"])[POLLUTANTS].mean()
    expected = {}
    for loc, grp in hourly.groupby(level=0):
        hours = sorted(h for _, h in grp.index)
        for prev, nxt in zip(hours, hours[1:]):
            missing = (nxt - prev) // 3600 - 1
            if missing < 1 or missing > 3:
                continue
            before, after = hourly.loc[(loc, prev)], hourly.loc[(loc, nxt)]
            for p in POLLUTANTS:
                if pd.isna(before[p]) or pd.isna(after[p]):
                    continue
                for h in range(prev + 3600, nxt, 3600):
                    expected[(loc, h, p)] = before[p] + (after[p] - before[p]) * (h - prev) / (nxt - prev)
    got = audits.gap_interpolation(spark, sf0001).selectExpr(
        "location", "unix_seconds(hour) AS h", "pollutant", "value"
    ).collect()
    actual = {(r["location"], r["h"], r["pollutant"]): r["value"] for r in got}
    assert len(got) == len(actual)
    assert actual.keys() == expected.keys()
    for k, v in expected.items():
        assert math.isclose(actual[k], v, rel_tol=1e-9, abs_tol=1e-9)


def test_rolling_averages_brute_force(spark, sf0001, staged_pdf):
    expected = collections.Counter()
    for site, rows in staged_pdf.groupby("location"):
        rows = rows.sort_values("epoch")
        first = rows.epoch.searchsorted(rows.epoch - 86400, side="right")
        last = rows.epoch.searchsorted(rows.epoch, side="right")
        for at, a, b in zip(rows.epoch, first, last):
            means = [round(rows[p].iloc[a:b].mean(), 6) for p in ("pm2_5", "no2")]
            expected[site, at, b - a, *[None if pd.isna(m) else m for m in means]] += 1
    found = audits.rolling_24h_avg(spark, sf0001).selectExpr(
        "location", "unix_seconds(measurement_time)", "n_24h", "pm2_5_24h", "no2_24h"
    )
    found = sorted((tuple(r) for r in found.collect()), key=str)
    expected = sorted(expected.elements(), key=str)
    assert [r[:3] for r in found] == [r[:3] for r in expected]
    for column in (3, 4):
        assert [r[column] for r in found] == pytest.approx([r[column] for r in expected], abs=1e-5)
