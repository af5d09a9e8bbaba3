"""Each job with a DuckDB statement gives the same rows as that statement."""

import os

import pytest

from leadfunnel.plans import audit, events, features, funnel, groups, profiling, sales, snapshots, spine, stage_score, touches
from leadfunnel.plans import sql as statements
from leadfunnel.streaming import events as streams
from leadfunnel.testing import compare

MODULES = (audit, snapshots, spine, events, features, funnel, groups, sales, profiling, stage_score, touches, streams)


def job(name):
    for mod in MODULES:
        if hasattr(mod, name):
            return getattr(mod, name)
    raise KeyError(name)


@pytest.mark.parametrize("name", statements.available())
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_statement(spark, data_root, name, scale):
    tables = os.path.join(data_root, scale)
    ok, msg = compare(job(name)(spark, tables), tables, statements.statement(name))
    assert ok, msg
