"""Text quality by weak supervision.

Simple rules look at each text and vote "good" or "bad" or abstain. No rule
rejects a text alone. Expectation-maximisation estimates from the votes on all
texts how often each rule votes which way on good and on bad texts. From that
follows each text's probability of being good, given all of its votes.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from .storage import corpus_table

SYMBOLS = "#*$%&|<>"
SYMBOL_BYTES = SYMBOLS.encode()
BLANKS = " \t\n\x0b\x0c\r"
LINE_ENDS = (".", "!", "?", ":", ";", '"', "”", "。")
# Very common words of English, German, French and Spanish.
COMMON_WORDS = frozenset(b"the of and to in that is was for with der die das und ist nicht den von mit auch "
                         b"le la les de et est que dans pour une el los y en por con se un no".split())
WINDOW = 3
LEAST_WORDS, MOST_REPEATED = 50, 0.5
KEEP_PROBABILITY = 0.5

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_ended_lines",
          "n_upper", "n_digits", "n_common", "n_marked"]


def repeated_words(words: list) -> int:
    """How many of the words lie in a window of three that occurs twice or more."""
    if len(words) <= WINDOW:
        return 0
    numbers: dict = {}
    codes = np.array([numbers.setdefault(w, len(numbers)) for w in words], dtype=np.int64)
    pairs = np.unique(codes[:-2] * len(numbers) + codes[1:-1], return_inverse=True)[1]
    _, window, times = np.unique(pairs * len(numbers) + codes[2:], return_inverse=True, return_counts=True)
    found = times[window] > 1
    covered = np.zeros(len(words), dtype=bool)
    for i in range(WINDOW):
        covered[i:i + len(found)] |= found
    return int(covered.sum())


def measure(text: str | None) -> tuple[int, ...]:
    """The counts named in `COUNTS`; all zero for a missing text."""
    text = text or ""
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    lines = [x for x in text.split("\n") if x.strip(BLANKS)]
    joined = b"".join(words)
    octets = np.frombuffer(joined, dtype=np.uint8)
    return (len(words), int(((octets & 0xC0) != 0x80).sum()), sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)),
            repeated_words(words), len(lines), sum(x.rstrip(BLANKS).endswith(LINE_ENDS) for x in lines),
            int(((octets >= 65) & (octets <= 90)).sum()), int(((octets >= 48) & (octets <= 57)).sum()),
            sum(map(COMMON_WORDS.__contains__, data.lower().split())), sum(bool(x.strip(SYMBOL_BYTES) != x) for x in words))


@dataclass(frozen=True)
class QualityRule:
    """Votes by a share: "bad" if it lies outside the wide range, "good" if inside the narrow one, else not at all."""

    name: str
    share: Callable[[pd.DataFrame], pd.Series]
    narrow: tuple[float, float]
    wide: tuple[float, float]


def _per(part: str, whole: str) -> Callable[[pd.DataFrame], pd.Series]:
    return lambda c: c[part] / c[whole].clip(lower=1)


ANY = float("inf")
RULES = (
    QualityRule("length", lambda c: c["n_words"], (100, 100_000), (50, ANY)),
    QualityRule("word length", _per("word_chars", "n_words"), (3.5, 9), (3, 12)),
    QualityRule("symbols", _per("n_symbols", "n_words"), (0, 0.02), (0, 0.1)),
    QualityRule("marked words", _per("n_marked", "n_words"), (0, 0.02), (0, 0.1)),
    QualityRule("repeated lines", _per("n_dup_lines", "n_lines"), (0, 0.1), (0, 0.5)),
    QualityRule("repeated words", _per("n_repeat_words", "n_words"), (0, 0.1), (0, 0.3)),
    QualityRule("capitals", _per("n_upper", "word_chars"), (0, 0.08), (0, 0.25)),
    QualityRule("digits", _per("n_digits", "word_chars"), (0, 0.03), (0, 0.15)),
    QualityRule("common words", _per("n_common", "n_words"), (0.08, 0.7), (0.02, 0.9)),
)
ABSTAIN, BAD, GOOD = 0, 1, 2
VOTES = 3
# Votes (none, "bad", "good") that a rule is taken to cast on good and on bad texts before any is seen, as a share of
# all texts. They say which of the two groups of texts is the good one.
GOOD_PRIOR, BAD_PRIOR = np.array([0.004, 0.0002, 0.0158]), np.array([0.008, 0.008, 0.004])


def votes(counts: pd.DataFrame) -> np.ndarray:
    """The vote of each rule (columns) on each text (rows)."""
    columns = []
    for rule in RULES:
        share = rule.share(counts)
        columns.append(np.select([~share.between(*rule.wide), share.between(*rule.narrow)], [BAD, GOOD], ABSTAIN))
    return np.stack(columns, axis=1)


def pattern_number(ballots: np.ndarray) -> np.ndarray:
    """One number for all votes on a text."""
    return ballots @ VOTES ** np.arange(ballots.shape[1])


def pattern_votes(numbers: np.ndarray, rules: int) -> np.ndarray:
    """The votes that a pattern number stands for."""
    return numbers[:, None] // VOTES ** np.arange(rules) % VOTES


def fit_rules(patterns: np.ndarray, texts: np.ndarray, rules: int, most_rounds: int = 500) -> np.ndarray:
    """The probability of being good for each pattern of votes, seen on `texts` texts each.

    Starts from the majority of votes. Stops when no probability moves by 1e-6.
    """
    ballots = pattern_votes(patterns, rules)
    cast = np.stack([ballots == v for v in range(VOTES)], axis=2).astype(float)
    margin = (ballots == GOOD).sum(axis=1) - 2 * (ballots == BAD).sum(axis=1)
    good = 1 / (1 + np.exp(-margin.astype(float)))
    for _ in range(most_rounds if len(patterns) else 0):
        logs = []
        for weight, prior in ((good * texts, GOOD_PRIOR), ((1 - good) * texts, BAD_PRIOR)):
            seen = np.einsum("p,prv->rv", weight, cast) + prior * texts.sum()
            rates = seen / seen.sum(axis=1, keepdims=True)
            logs.append(np.log((weight.sum() + 1) / (texts.sum() + 2)) + np.einsum("prv,rv->p", cast, np.log(rates)))
        new = 1 / (1 + np.exp(np.clip(logs[1] - logs[0], -700, 700)))
        moved, good = np.abs(new - good).max(initial=0), new
        if moved < 1e-6:
            break
    return good


def _measured(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([measure(t) for t in texts], columns=COUNTS)


def learn_quality(docs: DataFrame) -> dict[int, float]:
    """Count the patterns of votes on every `text` and estimate each pattern's probability of being good.

    There are at most 3 to the power of the number of rules patterns, whatever the number of texts.
    """
    @pandas_udf("long")
    def pattern(texts: pd.Series) -> pd.Series:
        return pd.Series(pattern_number(votes(_measured(texts))))

    rows = docs.select(pattern("text").alias("pattern")).groupBy("pattern").count().collect()
    seen = np.array([r["pattern"] for r in rows], dtype=np.int64)
    return dict(zip(seen.tolist(), fit_rules(seen, np.array([r["count"] for r in rows], dtype=float), len(RULES)).tolist()))


def quality_column(text: Column, learned: dict[int, float]) -> Column:
    """A struct of the counts, `base_failed`, the probability of being good and `kept`.

    Texts of fewer than 50 words, or with over half of their words in repeated
    windows, fail whatever the rules say.
    """
    fields = ", ".join(f"{c} long" for c in COUNTS)

    @pandas_udf(f"{fields}, base_failed boolean, probability double, kept boolean")
    def judge(texts: pd.Series) -> pd.DataFrame:
        out = _measured(texts)
        numbers = pattern_number(votes(out))
        out["base_failed"] = (out["n_words"] < LEAST_WORDS) | (out["n_repeat_words"] > MOST_REPEATED * out["n_words"])
        out["probability"] = [learned[n] for n in numbers.tolist()]
        out["kept"] = ~out["base_failed"] & (out["probability"] >= KEEP_PROBABILITY)
        return out

    return judge(text)


def score_quality(docs: DataFrame) -> DataFrame:
    """Add the struct `quality` (see `quality_column`) to `docs` (text, ...), learning from all of its texts.

    A missing or empty text has no words and fails. Rows and other columns stay; a column `quality` is replaced.
    """
    return docs.withColumn("quality", quality_column(F.col("text"), learn_quality(docs)))


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of `docs` that are kept, unchanged."""
    return docs.where(quality_column(F.col("text"), learn_quality(docs))["kept"])


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, probability of being good and verdict for every document of the corpus."""
    scored = score_quality(corpus_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return scored.select("doc_id", *[f"quality.{c}" for c in COUNTS[:5]], "quality.base_failed", "quality.kept", "quality.probability")
