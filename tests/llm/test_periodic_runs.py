import hashlib
import random

import numpy as np

from leadfunnel.llm.periodic_runs import lyndon_lengths, periodic_runs, run_summary


def runs_by_hand(words, min_words=12):
    """Every maximal stretch in which words q apart are equal, for each q, unless a smaller period fits too."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        start = 0
        for i in range(q, len(words) + 1):
            if i == len(words) or words[i] != words[i - q]:
                if i - start >= max(min_words, 2 * q):
                    found.setdefault((start, i - start), q)
                start = i - q + 1
    return sorted((s, n, q) for (s, n), q in found.items())


def collapsed_by_hand(words, runs):
    dropped = {i for s, n, q in runs for i in range(s + q, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_longest_lyndon_words():
    rng = random.Random(1)
    for _ in range(200):
        s = [rng.randint(1, 3) for _ in range(rng.randint(1, 12))]
        want = [max(j - i for j in range(i + 1, len(s) + 1) if all(s[i:j] < s[k:j] for k in range(i + 1, j))) for i in range(len(s))]
        assert lyndon_lengths(np.array([0, *s, 0]))[1:-1].tolist() == want


def test_runs_equal_brute_force(spark):
    rng, texts = random.Random(2), []
    for _ in range(150):
        words = [rng.choice("abc"[:rng.randint(1, 3)]) for _ in range(rng.randint(0, 60))]
        at, p, n = rng.randint(0, 20), rng.randint(1, 15), rng.randint(0, 60)
        words[at:at] = [words[i % p % len(words)] if words else "a" for i in range(n)]
        texts.append(words)
    texts += [["a"] * 3000, ["a", "b"] * 6, ["a"] * 11, list("abaababaabaab" * 20), [str(i % 700) for i in range(2000)]]
    df = spark.createDataFrame([(i, "\t\n ".join(t) + " ") for i, t in enumerate(texts)], "doc_id long, text string")
    for least in (2, 5, 12):
        found = {r["doc_id"]: r for r in periodic_runs(df, least).collect()}
        for i, words in enumerate(texts):
            want = runs_by_hand(words, least)
            assert [tuple(r) for r in found[i]["runs"]] == want, (least, words)
            assert found[i]["n_words"] == len(words) and found[i]["collapsed"] == collapsed_by_hand(words, want)


def test_odd_rows(spark):
    rows = [(1, None, 1), (None, "é é x " * 9, 2), (3, "", 3), (3, " \n", 4), (3, "Ab ab " * 6, 5), (3, "Ab ab " * 6, 5)]
    df = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    found = sorted((r["n_words"], [tuple(x) for x in r["runs"]], r["collapsed"]) for r in periodic_runs(df).collect())
    assert found == [(0, [], "")] * 3 + [(12, [(0, 12, 2)], "Ab ab")] * 2 + [(18, [(0, 18, 2)], "é é x")]
    assert run_summary(df.limit(0)).collect() == []


def test_summary_of_the_corpus(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/odd/documents.parquet").select("doc_id", "text")
    want = []
    for d in docs.collect():
        words = [w.decode() for w in (d["text"] or "").encode().split()]
        # A run of 12 words holds 6 neighbouring words twice; nearly no text does.
        sixes = [tuple(words[i:i + 6]) for i in range(len(words) - 5)]
        runs = runs_by_hand(words) if len(sixes) != len(set(sixes)) and len(words) < 1500 else None
        if runs is None and len(sixes) != len(set(sixes)):
            continue
        runs = runs or []
        top = max(runs, key=lambda r: (r[1], -r[0], -r[2])) if runs else None
        want.append((d["doc_id"], len(runs), *(top or (None,) * 3), 1000 * top[1] // top[2] if top else None,
                     hashlib.sha256("".join(f"{s},{n},{q}\n" for s, n, q in runs).encode()).hexdigest(),
                     hashlib.sha256(collapsed_by_hand(words, runs).encode()).hexdigest()))
    found = {tuple(r) for r in run_summary(docs).collect()}
    assert len(want) > 500 and set(want) <= found
