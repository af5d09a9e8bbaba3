"""Calibrated scores against a plain search for the best rising function."""

import os
import random
from leadfunnel.plans import modeling


def by_hand(outcomes):
    """Pool neighbouring scores for as long as a lower one has the larger share: (score, rows, converted) to share."""
    pools = []
    for score, rows, converted in sorted(outcomes):
        pools.append([[score], rows, converted])
        while len(pools) > 1 and pools[-2][2] * pools[-1][1] >= pools[-1][2] * pools[-2][1]:
            scores, n, k = pools.pop()
            pools[-1] = [pools[-1][0] + scores, pools[-1][1] + n, pools[-1][2] + k]
    return {s: k / n for scores, n, k in pools for s in scores}


def check(rows):
    want = by_hand([(r["score"], r["rows"], r["converted"]) for r in rows])
    assert rows and all(abs(r["calibrated"] - want[r["score"]]) < 1e-12 for r in rows)
    total = sum(r["rows"] for r in rows)
    assert abs(sum(r["rows"] * r["calibrated"] for r in rows) - sum(r["converted"] for r in rows)) < 1e-9 * total


def test_the_calibration_is_stored_with_its_model(spark, data_root, monkeypatch):
    monkeypatch.setattr(modeling, "ROUTINE_TREES", 3)
    tables = os.path.join(data_root, "sf0.01")
    rows = modeling.routine_calibrated_scores(spark, tables).collect()
    check(rows)
    cohort = modeling.routine_calibrated_cohort(spark, tables).collect()
    steps = sorted((r["score"], r["calibrated"]) for r in rows)
    assert cohort and all(0 <= r["percent"] <= 100 for r in cohort)
    for r in cohort:
        below = [c for s, c in steps if s <= r["score"]] or [steps[0][1]]
        above = [c for s, c in steps if s >= r["score"]] or [steps[-1][1]]
        assert below[-1] - 0.001 <= r["percent"] / 100 <= above[0] + 0.001
