import random
from itertools import combinations

import xxhash
from pyspark.sql import functions as F

from leadfunnel.llm.simhash import close_pairs, drop_near_duplicates, near_duplicate_documents, near_duplicates


def by_hand(text):
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        low = low.replace(c, " ")
    words = [w for w in low.split(" ") if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_close_pairs_equal_all_comparisons(spark):
    rng = random.Random(1)
    values = {0, (1 << 64) - 1}
    for _ in range(40):
        base = rng.getrandbits(64)
        values |= {base ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4))) for _ in range(8)}
    signed = sorted(v - (1 << 64) if v >> 63 else v for v in values)
    df = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    for limit in (1, 2, 3):
        want = {(a, b) for a, b in combinations(signed, 2) if ((a ^ b) & (1 << 64) - 1).bit_count() <= limit}
        found = [tuple(r) for r in close_pairs(df, limit).collect()]
        assert len(found) == len(set(found)) and set(found) == want


def test_groups_of_the_corpus_equal_brute_force(spark, data_root):
    folder = f"{data_root}/odd"
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    prints = {}
    for d in docs:
        prints.setdefault(by_hand(d["text"]), []).append(d["doc_id"])
    parent = {p: p for p in prints}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in combinations(prints, 2):
        if (a ^ b).bit_count() <= 2:
            parent[root(a)] = root(b)
    least = {}
    for p, ids in prints.items():
        known = [i for i in [*ids, least.get(root(p))] if i is not None]
        least[root(p)] = min(known) if known else None
    want = sorted(((i, f"{p:016x}", least[root(p)]) for p, ids in prints.items() for i in ids), key=str)
    assert sorted((tuple(r) for r in near_duplicate_documents(spark, folder).collect()), key=str) == want


def test_one_document_of_each_group_stays(spark):
    text = "a text of a few words that is copied "
    rows = [(5, text * 9, "x"), (2, text * 9, "y"), (2, text * 9, "y"), (7, "quite another text with its own words", "z"),
            (8, None, "n"), (9, " \n", "n"), (None, text * 9, "unnamed")]
    df = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    kept = drop_near_duplicates(df)
    assert kept.columns == df.columns
    assert sorted((tuple(r) for r in kept.collect()), key=str) == sorted([rows[1], rows[3], rows[4], rows[6]], key=str)
    assert near_duplicates(df.limit(0)).collect() == []


def test_each_group_keeps_one_row_where_ids_repeat(spark):
    one, two, three = ("first text with words of its own", "something else is written in here", "nothing like the others at all, really")
    rows = [(1, one), (2, one), (2, two), (3, two), (4, three), (4, one)]
    kept = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept)) == [(1, one), (2, two), (4, three)]


def test_candidates_are_not_gathered_on_the_driver(spark, tmp_path):
    spark.range(1000).select(F.xxhash64("id").alias("fingerprint")).write.parquet(str(tmp_path / "prints"))
    pairs = close_pairs(spark.read.parquet(str(tmp_path / "prints")), 2)
    assert "BroadcastHashJoin" not in pairs._jdf.queryExecution().executedPlan().toString()
