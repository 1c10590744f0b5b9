"""Monthly drift against plain counting, on rows made up for the test."""

import random
from collections import Counter
from datetime import date

import pytest

from casewise.operators import drift


def test_drift_equals_plain_shares(spark):
    random.seed(2)
    months = [date(2020 + m // 12, m % 12 + 1, 1) for m in range(40) if m not in (5, 6, 20)]
    rows = [(random.choice(months), random.choice(["a", "b", None, "A"]), m // 300)
            for m in range(1500)]
    # After a gap of more than a year nothing is left to compare with.
    rows += [(date(2026, 1, 1), "a", 1), (date(2026, 2, 1), "a", 1), (date(2026, 3, 1), None, 1)]
    found = drift.monthly_drift(spark.createDataFrame(rows, "month date, word string, code int"),
                                "month", ["word", "code"]).collect()
    assert len(found) == 2 * len({r[0] for r in rows})
    for row in found:
        at = row["month"].year * 12 + row["month"].month
        place = {"word": 1, "code": 2}[row["feature"]]
        now = Counter(r[place] for r in rows if r[0] == row["month"])
        past = Counter(r[place] for r in rows if 1 <= at - r[0].year * 12 - r[0].month <= 12)
        n, before = sum(now.values()), sum(past.values())
        assert (row["n"], row["n_before"]) == (n, before)
        if not before:
            assert row["drift"] is None and row["unseen"] is None
            continue
        gaps = sum(abs(now[v] / n - past[v] / before) for v in now | past) / 2
        assert row["drift"] == pytest.approx(gaps, abs=1e-12)
        assert row["unseen"] == pytest.approx(sum(now[v] for v in now if v not in past) / n)
        assert 0 <= row["unseen"] <= row["drift"] <= 1
    same = {r["month"]: r["drift"] for r in found if r["feature"] == "word"}
    assert same[date(2026, 2, 1)] == 0 and same[date(2026, 3, 1)] == 1
