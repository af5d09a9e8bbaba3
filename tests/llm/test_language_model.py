import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from leadfunnel.llm import language_model
from leadfunnel.llm.count_tables import blocks, merge_blocks
from leadfunnel.llm.language_model import discounts, document_scores, score_texts, train

TEXTS = ["the cat sat on the mat", "The dog sat on the log the dog sat", None, "", "a cat and a dog", "the the the"] * 2 + ["rare words here"]


def by_hand(train_texts, text):
    """Interpolated modified Kneser-Ney from its formulas."""
    tokens = lambda t: [*(t or "").lower().split(), ""]
    words, pairs = Counter(), Counter()
    for t in train_texts:
        w = tokens(t)
        words.update(w)
        pairs.update(zip(["", *w], w))
    before, after = defaultdict(list), Counter()
    for (a, b), n in pairs.items():
        before[a].append(n)
        after[b] += 1
    level = lambda counts: [sum(c == k for c in counts) for k in range(1, 5)]
    d, e = discounts(level(pairs.values())), discounts(level(after.values()))
    total = sum(after.values())
    new = sum(e[min(n, 3)] for n in after.values()) / total / (len(words) + 1)
    score = 0
    w = tokens(text)
    for a, b in zip(["", *w], w):
        p = max(after[b] - e[min(after[b], 3)], 0) / total + new
        if words[a]:
            p = (max(pairs[a, b] - d[min(pairs[a, b], 3)], 0) + sum(d[min(n, 3)] for n in before[a]) * p) / words[a]
        score += math.log10(p)
    return score


def test_blocks_merge_to_exact_counts():
    rng = np.random.default_rng(1)
    keys = rng.integers(0, 2**63, 500, dtype=np.uint64)[rng.integers(0, 500, 5000)]
    found = {}
    import pandas as pd
    rows = pd.DataFrame([r for part in np.split(keys, 5) for r in blocks(part, np.ones(1000, np.int64), 7)], columns=["bucket", "keys", "counts"])
    for _, part in rows.groupby("bucket"):
        k, c = merge_blocks(part)
        assert (np.diff(k.astype(object)) > 0).all()
        found.update(zip(k.tolist(), c.tolist()))
    assert found == Counter(keys.tolist())


@pytest.mark.parametrize("per_block", [3_000_000, 5])
def test_scores_equal_the_formulas(spark, tmp_path, monkeypatch, per_block):
    monkeypatch.setattr(language_model, "TOKENS_PER_BLOCK", per_block)
    df = spark.createDataFrame([(i, t, 1.0) for i, t in enumerate(TEXTS)], "doc_id long, text string, score double").repartition(3)
    model = train(df, str(tmp_path))
    new = ["the cat sat", "unseen words only", "", None, "THE\tdog"]
    found = score_texts(spark.createDataFrame([(i, t) for i, t in enumerate(new)] + [(None, "the")], "doc_id long, text string"), model).collect()
    assert len(found) == 6
    for r in found[:5]:
        assert r["score"] == pytest.approx(by_hand(TEXTS, new[r["doc_id"]]))


def test_probabilities_of_all_words_add_up(spark, tmp_path):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "doc_id long, text string")
    model = train(df, str(tmp_path))
    vocabulary = sorted({w for t in TEXTS for w in (t or "").lower().split()}) + ["unseen"]
    for first in ("the", "dog"):
        logs = [model.log_probabilities(language_model.tokens_of(f"{first} {w}"))[0][1] for w in vocabulary]
        end = model.log_probabilities(language_model.tokens_of(first))[0][1]
        assert sum(10**x for x in [*logs, end]) == pytest.approx(1)


def test_an_empty_table_can_be_trained_on_and_scored(spark, tmp_path):
    none = spark.createDataFrame([], "doc_id long, text string")
    model = train(none, str(tmp_path))
    assert score_texts(none, model).collect() == []
    assert score_texts(spark.createDataFrame([(1, "a b")], "doc_id long, text string"), model).first()["n_known"] == 0


def test_held_out_documents_are_predicted_better_than_by_frequencies(spark, data_root):
    folder = f"{data_root}/odd"
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    tokens = lambda t: [*(t or "").encode().lower().split(), b""]
    out = lambda i: i is not None and zlib.crc32(str(i).encode()) % 5 == 1
    counts = Counter(w for d in docs if not out(d["doc_id"]) for w in tokens(d["text"]))
    n, v = sum(counts.values()), len(counts)
    want = sorted((str(d["doc_id"]), out(d["doc_id"]), len(tokens(d["text"])), sum(counts[w] > 0 for w in tokens(d["text"])), n,
                   round(sum(math.log10((counts[w] + 0.5) / (n + 0.5 * (v + 1))) for w in tokens(d["text"])), 5)) for d in docs)
    rows = document_scores(spark, folder).collect()
    assert sorted((str(r["doc_id"]), r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"], round(r["base_score"], 5)) for r in rows) == want
    unseen = [r for r in rows if r["held_out"]]
    assert sum(r["score"] for r in unseen) > sum(r["base_score"] for r in unseen)
