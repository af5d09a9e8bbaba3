import random
from collections import Counter

import numpy as np

from leadfunnel.llm.quality import document_quality, fit_rules, keep_good, measure, repeated_words, score_quality


def repeated_by_hand(words):
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = {w for w, n in Counter(windows).items() if n > 1}
    return len({i + k for i, w in enumerate(windows) if w in often for k in range(3)})


def test_repeated_words_equal_a_plain_count():
    rng = random.Random(4)
    for _ in range(300):
        words = [rng.choice("abcd") for _ in range(rng.randint(0, 30))]
        assert repeated_words(words) == repeated_by_hand(words)


def test_counts():
    assert measure(None) == measure("") == (0,) * 11
    assert measure("Ab é# \n\nx\nx\n x\n \n \n")[:5] == (5, 7, 1, 1, 0)


def test_estimation_finds_accurate_rules():
    # Made-up votes: the first three rules are right in 90 % of cases, the fourth votes at random.
    rng = np.random.default_rng(0)
    good = rng.random(20_000) < 0.8
    right = rng.random((20_000, 4)) < [0.9, 0.9, 0.9, 0.5]
    ballots = np.where(right == good[:, None], 2, 1)
    patterns, which, counts = np.unique(ballots @ 3 ** np.arange(4), return_inverse=True, return_counts=True)
    found = fit_rules(patterns, counts.astype(float), 4)[which] >= 0.5
    assert (found == good).mean() > 0.95


def test_verdicts_agree_with_labels_that_no_rule_has_seen(spark, data_root):
    folder = f"{data_root}/sf0.01"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = document_quality(spark, folder).join(labels, "doc_id").where("not base_failed").collect()
    assert len(rows) > 100
    assert sum(r["kept"] == bool(r["quality"]) for r in rows) >= 0.97 * len(rows)


def test_odd_rows(spark):
    rng = random.Random(1)
    good = " ".join("".join(rng.choice("aeiounrst") for _ in range(rng.randint(2, 9))) + " the and"[:rng.choice([0, 4, 8])]
                    for _ in range(150)) + "."
    df = spark.createDataFrame([(1, good, "x"), (1, good, "x"), (2, None, "y"), (None, "", "z"), (3, "a " * 90_000, "w")],
                               "doc_id long, text string, quality string")
    assert [r["quality"]["base_failed"] for r in score_quality(df).orderBy("doc_id").collect()] == [True, False, False, True, True]
    kept = keep_good(df)
    assert kept.columns == df.columns and {tuple(r) for r in kept.collect()} <= {(1, good, "x")}
    assert keep_good(df.limit(0)).collect() == []
