import random

import pytest

from leadfunnel.llm.components import connected_components


def smallest_reachable(links):
    parent = {x: x for pair in links for x in pair}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {x: root(x) for x in parent}


@pytest.mark.parametrize("links", [
    [(i, i + 1) for i in range(40)],
    [(0, i) for i in range(1, 60)] + [(100, i) for i in range(101, 130)],
    [tuple(random.Random(i).sample(range(120), 2)) for i in range(90)],
])
def test_components_are_the_smallest_reachable_nodes(spark, tmp_path, links):
    df = spark.createDataFrame([*links, links[0], (5, None), (3, 3)], "a long, b long")
    found = [tuple(r) for r in connected_components(df, str(tmp_path)).collect()]
    assert len(found) == len(dict(found)) and dict(found) == smallest_reachable(links)


def test_nodes_can_be_strings_and_no_links_give_no_rows(spark, tmp_path):
    df = spark.createDataFrame([("b", "a"), ("c", "b"), ("y", "x")], "a string, b string")
    assert dict(map(tuple, connected_components(df, str(tmp_path / "s")).collect())) == dict(a="a", b="a", c="a", x="x", y="x")
    assert connected_components(df.limit(0), str(tmp_path / "none")).count() == 0
