import hashlib
import random
from collections import defaultdict

from leadfunnel.llm.prefix_tree import conversation_tree

TURNS = "conv_id long, turn long, role string, text string"


def tree_by_hand(conversations):
    """`conversations` maps ids to lists of (role, text)."""
    members = defaultdict(list)
    for c, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[k] for k in children[node]) or 1
        saved[node] = (len(members[node]) - 1) * (len(node[-1][1]) if node else 0) + sum(saved[k] for k in children[node])
    ends = {n: ",".join(str(c) for c in m if len(conversations[c]) == len(n)) for n, m in members.items()}
    return sorted((m[0], len(n), members[n[:-1]][0] if n else None, len(m), len(children[n]), leaves[n], saved[n],
                   hashlib.sha256(ends[n].encode()).hexdigest()) for n, m in members.items())


def found(df):
    return sorted(map(tuple, df.collect()))


def test_tree_equals_brute_force(spark):
    # Made-up turns. One conversation is long, many begin alike, some are copies or have no turns.
    rng = random.Random(4)
    talks = {c: [(rng.choice("ua"), "word " * rng.randint(0, 2)) for _ in range(rng.randint(0, 7))] for c in range(150)}
    talks |= {200 + c: [("u", "hello")] * (c % 4) + [("a", str(c % 3))] for c in range(60)}
    talks[500] = [("u", str(i)) for i in range(150)]
    talks[10_001] = talks[30_005] = talks[2]
    rows = [(c, i, *t) for c, turns in talks.items() for i, t in enumerate(turns)]
    rng.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    assert found(conversation_tree(spark.createDataFrame(rows, TURNS), ids)) == tree_by_hand(talks)


def test_odd_rows(spark):
    # Made-up turns with missing values, repeated rows and repeated numbers.
    rows = [(7, None, None, "b"), (7, 1, "a", None), (7, 1, "a", None), (9, 0, "", "b"), (9, 3, "z", "c"), (9, 3, "a", ""), (None, 0, "a", "x")]
    df = spark.createDataFrame(rows, TURNS).selectExpr("*", "role as node", "text as depth")
    want = {7: [("", "b"), ("a", ""), ("a", "")], 9: [("", "b"), ("a", ""), ("z", "c")]}
    assert found(conversation_tree(df)) == tree_by_hand(want)
    assert conversation_tree(df.limit(0)).collect() == []
    assert found(conversation_tree(df.limit(0), spark.createDataFrame([(3,), (4,)], "conv_id long"))) == tree_by_hand({3: [], 4: []})
