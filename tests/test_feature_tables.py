"""Feature tables by characteristic and feature distributions, against the tables they are made of."""

import os

import pandas as pd
import pytest

from leadfunnel.plans import events, features, spine
from leadfunnel.plans.study import CHARACTERISTIC_CELLS


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_events_count_once_per_characteristic(spark, data_root, scale):
    tables = os.path.join(data_root, scale)
    got = features.modelling_table_by_characteristic(spark, tables).toPandas().set_index(["opportunity_id", "contact_id"])
    rows = spine.build_spine(spark, tables).toPandas()
    pairs = events.enrich_events(spark, tables).toPandas()
    assert len(got) == len(rows)
    per_pair = pairs.groupby(["lead_id", "opportunity_id"]).size().rename("n").reset_index()
    expected = rows.merge(per_pair, "left").set_index(["opportunity_id", "contact_id"])["n"]
    for name, levels in CHARACTERISTIC_CELLS.items():
        total = got[[f"{name}_{level}" for level in levels]].sum(axis=1, min_count=len(levels))
        pd.testing.assert_series_equal(total.sort_index(), expected.sort_index(), check_names=False, check_dtype=False)
    webpages = pairs[pairs.activity_type_id == 1].groupby(["lead_id", "opportunity_id"]).size().rename("n").reset_index()
    visits = rows.merge(webpages, "left").set_index(["opportunity_id", "contact_id"])["n"].fillna(0)
    pd.testing.assert_series_equal(got["type_visit_webpage"].fillna(0).sort_index(), visits.sort_index(), check_names=False,
                                   check_dtype=False)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_feature_distributions(spark, data_root, scale):
    tables = os.path.join(data_root, scale)
    got = features.feature_distributions(spark, tables).toPandas()
    assert not got.duplicated(["feature", "level"]).any()
    rows = (spine.grouped_split(spark, tables).select("opportunity_id", "contact_id", "side").toPandas()
            .merge(spine.spine_profile(spark, tables).toPandas()).merge(features.sales_features(spark, tables).toPandas())
            .merge(features.modelling_table_counts(spark, tables).drop("account_id", "qo").toPandas()))
    names = [c for c in rows if c not in ("opportunity_id", "contact_id", "side")]
    assert set(got.feature) == set(names)
    train = (rows.side == "train").to_numpy()
    for name in names:
        part, values = got[got.feature == name], rows[name]
        assert part.all_rows.sum() == len(rows) and part.train_rows.sum() == train.sum()
        binned = part[part.lower.notna()]
        if len(binned):
            assert len(binned) == 30 and binned.lower.min() == values.min() and binned.upper.max() == pytest.approx(values.max())
            assert values.nunique(dropna=False) != 2
        for level, n, n_train in zip(part.level, part.all_rows, part.train_rows):
            if level is None:
                hit = values.isna()
            elif len(binned):
                width = values.max() - values.min()
                number = ((values - values.min()) * 30 // width + 1).clip(upper=30) if width else values * 0 + 1
                hit = number == int(level)
            else:
                hit = values.map(lambda v: v if isinstance(v, str) else None if pd.isna(v) else str(int(v))) == level
            assert (n, n_train) == (hit.sum(), (hit & train).sum()), (name, level)
