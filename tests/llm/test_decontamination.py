import hashlib
import random
import re

import pytest

from leadfunnel.llm import decontamination
from leadfunnel.llm.decontamination import benchmark_overlap, drop_contaminated, find_benchmark_passages


def words(text):
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)


def by_hand(text, items, size):
    own, hit, found = words(text), set(), set()
    for item, item_text in items:
        w = words(item_text)
        for i in range(max(1, len(w) - size + 1)) if w else []:
            window = w[i:i + size]
            for at in range(len(own) - len(window) + 1):
                if own[at:at + len(window)] == window:
                    hit.update(range(at, at + len(window)))
                    found.add(str(item))
    return len(own), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(own)


@pytest.mark.parametrize(("bits", "known"), [(decontamination.FILTER_BITS, decontamination.KNOWN_WORDS), (decontamination.PART_BITS, 2)])
def test_matches_equal_a_plain_search(spark, monkeypatch, bits, known):
    monkeypatch.setattr(decontamination, "FILTER_BITS", bits)
    monkeypatch.setattr(decontamination, "KNOWN_WORDS", known)
    rng = random.Random(6)
    text = lambda n: "".join(rng.choice("abc") + rng.choice([" ", ", ", "\n"]) for _ in range(rng.randint(0, n)))
    items = [(i, text(9)) for i in range(10)] + [(10, None), (11, ""), (2, "a b c a"), (12, "Z")]
    docs = [(i, text(40)) for i in range(80)] + [(80, None), (81, ""), (3, "A B C A b"), (82, "zé z! " + "a" * 10_000)]
    found = find_benchmark_passages(spark.createDataFrame([(*d, "clash") for d in docs], "doc_id long, text string, items string").repartition(3),
                                    spark.createDataFrame(items, "item_id long, text string"), window_words=4).collect()
    got = sorted((r["doc_id"], r["n_words"], len(r["hits"]), r["items"], r["contaminated"]) for r in found)
    assert got == sorted((i, *by_hand(t, items, 4)) for i, t in docs)


def test_a_passage_with_an_inserted_word_is_a_proximity_match(spark):
    item = "one two three four five six seven eight nine ten eleven twelve thirteen"
    df = spark.createDataFrame([(1, "x " * 9 + item), (2, item.replace("six", "six extra")), (3, "one two"), (None, item)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, item)], "item_id long, text string")
    found = {r["doc_id"]: (r["items"], r["near_items"]) for r in find_benchmark_passages(df, benchmark).collect()}
    assert found == {1: (["7"], []), 2: ([], ["7"]), 3: ([], []), None: (["7"], [])}
    assert sorted((r["doc_id"] for r in drop_contaminated(df, benchmark).collect()), key=str) == [2, 3]
    assert drop_contaminated(df, benchmark.limit(0)).count() == 4 and drop_contaminated(df.limit(0), benchmark).count() == 0


def test_only_contaminated_rows_go_where_ids_repeat_or_are_missing(spark):
    item = " ".join(f"w{i}" for i in range(15))
    rows = [(1, item), (1, "an innocent text"), (None, item), (None, "another innocent text"), (None, None), (2, "x " + item), (2, ""), (2, "")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    kept = drop_contaminated(df, spark.createDataFrame([(7, item)], "item_id long, text string"))
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([rows[1], rows[3], rows[4], rows[6], rows[7]], key=str)


def test_overlap_of_the_corpus_equals_a_plain_search(spark, data_root):
    folder = f"{data_root}/odd"
    items = [tuple(r) for r in spark.read.parquet(f"{folder}/benchmark.parquet").select("item_id", "text").collect()]
    windows = {}
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - 12)) if w else []:
            windows.setdefault(tuple(w[i:i + 13]), set()).add(item)
    sizes = {len(w) for w in windows}
    want = []
    for d in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect():
        own, hit, found = words(d["text"]), set(), set()
        for size in sizes:
            for at in range(len(own) - size + 1):
                if (ids := windows.get(tuple(own[at:at + size]))):
                    hit.update(range(at, at + size))
                    found |= ids
        listed = ",".join(sorted(str(i) for i in found if i is not None))
        want.append((d["doc_id"], len(own), len(hit), hashlib.sha256(listed.encode()).hexdigest()))
    got = [(r["doc_id"], r["n_words"], r["n_hit"], r["items_sha256"]) for r in benchmark_overlap(spark, folder).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
