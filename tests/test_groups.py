"""Linked groups against a plain search."""

import random

from leadfunnel.operators.graphs import linked_groups


def by_hand(links):
    near = {}
    for a, b in links:
        if a is not None and b is not None:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    found = {}
    for start in sorted(near):
        waiting = [] if start in found else [start]
        while waiting:
            node = waiting.pop()
            if node not in found:
                found[node] = start
                waiting.extend(near[node])
    return found


def test_groups_equal_a_plain_search(spark):
    rng = random.Random(4)
    chain = list(range(1000, 1300))
    rng.shuffle(chain)
    links = [*zip(chain, chain[1:]), *[(5000, n) for n in range(5001, 5400)], (1, 2), (2, 3), (3, 1), (1, 2), (9, 9), (None, 7), (8, None)]
    links += [(rng.randint(10_000, 10_400), rng.randint(10_000, 10_400)) for _ in range(180)]
    df = spark.createDataFrame([(*link, "x") for link in links], "a long, b long, label string")
    assert {r["node"]: r["label"] for r in linked_groups(df).collect()} == by_hand(links)
    assert linked_groups(df.limit(0)).count() == 0
