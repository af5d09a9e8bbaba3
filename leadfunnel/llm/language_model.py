"""A word-pair language model with interpolated modified Kneser-Ney smoothing.

Spark counts words and word pairs. The counts become sorted arrays in the shared
folder (see `count_tables`), which the workers that score texts map into memory.
The probability of a word after another one is its discounted share among the
followers, plus what the discounts set free times the probability of the word
in new surroundings. The latter depends on how many different words it follows.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .count_tables import BLOCKS, CountTable, blocks, mapped_array, merge_blocks, save_array
from .storage import corpus_table, run_folder, stored

WORD_BITS = np.uint64(32)
TOKENS_PER_BLOCK, TEXTS_PER_STEP = 3_000_000, 512
LEVELS = 3  # discounts differ for counts of one, two, and more
SCORES = "doc_id long, n_tokens long, n_known long, base_score double, score double"


def tokens_of(text: str | None) -> np.ndarray:
    """Hashes of the words, A-Z lower-cased, and of the end, which has an empty name."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    return np.fromiter(map(xxhash.xxh64_intdigest, [*words, b""]), dtype=np.uint64, count=len(words) + 1)


def _pairs(numbers: np.ndarray) -> np.ndarray:
    """Keys of each token with the one before it, for whole texts in a row."""
    before = np.roll(numbers, 1)  # an end precedes each text, and the last token is one
    return (before.astype(np.uint64) << WORD_BITS) | numbers.astype(np.uint64)


def _steps(batches):
    """Texts in small steps: the ids, all tokens in a row, and the number of tokens of each text."""
    for whole in batches:
        for at in range(0, whole.num_rows, TEXTS_PER_STEP):
            batch = whole.slice(at, TEXTS_PER_STEP)
            each = [tokens_of(t) for t in batch.column(1).to_pylist()]
            yield batch.column(0), np.concatenate(each), np.array([len(t) for t in each])


def _counted(docs: DataFrame, buckets: int, words: tuple[str, list[int]] | None = None) -> DataFrame:
    """Blocks of word counts, or of pair counts if the table of words is given."""
    def count(batches):
        def flushed(held):
            keys = np.concatenate(held)
            rows = list(zip(*blocks(keys, np.ones(len(keys), np.int64), buckets)))
            return pa.RecordBatch.from_arrays([pa.array(rows[0], pa.int32()), pa.array(rows[1], pa.binary()), pa.array(rows[2], pa.binary())],
                                              names=["bucket", "keys", "counts"])

        table, held = words and opened_table(words[0], tuple(words[1])), []
        for _, tokens, _ in _steps(batches):
            held.append(_pairs(table.find(tokens)[0]) if table else tokens)
            if sum(map(len, held)) >= TOKENS_PER_BLOCK:
                yield flushed(held)
                held = []
        if held:
            yield flushed(held)

    return docs.select("doc_id", "text").mapInArrow(count, BLOCKS)


@lru_cache(maxsize=4)
def opened_table(folder: str, sizes: tuple[int, ...]) -> CountTable:
    """The mapped table of this worker."""
    return CountTable(folder, list(sizes))


def _levels(counts: np.ndarray) -> list[int]:
    """How many counts are one, two, three and four."""
    return [int((counts == k).sum()) for k in range(1, LEVELS + 2)]


def discounts(n: list[int]) -> np.ndarray:
    """Discounts of counts 0, 1, 2 and more, from the numbers of counts that are one to four.

    Where a formula lacks data or leaves its range, the discount is half the count at most.
    """
    share = n[0] / (n[0] + 2 * n[1]) if n[0] + n[1] else 0.5
    found = [k - (k + 1) * share * n[k] / n[k - 1] if n[k - 1] and n[k] else k / 2 for k in range(1, LEVELS + 1)]
    return np.array([0.0, *[d if 0 < d < k else k / 2 for k, d in enumerate(found, 1)]])


def _store_words(counted: DataFrame, folder: str, buckets: int) -> tuple[list[int], int]:
    """Merge the word counts into array files; returns the size of each bucket and the number of tokens."""
    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        b, (keys, counts) = int(rows["bucket"].iloc[0]), merge_blocks(rows)
        attempt = TaskContext.get().taskAttemptId()
        save_array(f"{folder}/keys-{b}", keys, attempt)
        save_array(f"{folder}/counts-{b}", counts.astype("<u4"), attempt)
        return pd.DataFrame({"bucket": [b], "size": [len(keys)], "total": [counts.sum()]})

    found = stored(counted.groupBy("bucket").applyInPandas(merge, "bucket int, size long, total long"), folder, "sizes").collect()
    sizes = {r["bucket"]: r["size"] for r in found}
    return [sizes.get(b, 0) for b in range(buckets)], sum(r["total"] for r in found)


def _store_pairs(counted: DataFrame, folder: str, buckets: int, word_begins: list[int]) -> tuple[list[int], list[int], list[int]]:
    """Merge the pair counts into array files, and store for each word its followers by count and its predecessors.

    Returns the size of each bucket, how many pairs occur once to four times, and
    how many words have one to four, or three and more predecessors, and all of these.
    """
    parts = "part int, bucket int, size long, levels array<long>, words binary, stats binary"

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        b, (keys, counts) = int(rows["bucket"].iloc[0]), merge_blocks(rows)
        attempt = TaskContext.get().taskAttemptId()
        save_array(f"{folder}/keys-{b}", keys, attempt)
        save_array(f"{folder}/counts-{b}", counts.astype("<u4"), attempt)
        before, word = (keys >> WORD_BITS).astype(np.int64), (keys & np.uint64(0xFFFFFFFF)).astype(np.int64)
        words, at = np.unique(np.concatenate([before, word]), return_inverse=True)
        stats = np.zeros((len(words), LEVELS + 1), dtype="<u4")
        for level in range(1, LEVELS + 1):
            stats[:, level - 1] = np.bincount(at[:len(keys)][np.minimum(counts, LEVELS) == level], minlength=len(words))
        stats[:, LEVELS] = np.bincount(at[len(keys):], minlength=len(words))
        edges = np.searchsorted(words, word_begins)
        out = [(p, b, 0, None, words[i:j].astype("<i8").tobytes(), stats[i:j].tobytes())
               for p, (i, j) in enumerate(zip(edges, edges[1:])) if i < j]
        return pd.DataFrame([(-1, b, len(keys), _levels(counts), b"", b""), *out], columns=[x.split()[0] for x in parts.split(", ")])

    merged = stored(counted.groupBy("bucket").applyInPandas(merge, parts), folder, "parts")

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        p = int(rows["part"].iloc[0])
        total = np.zeros((word_begins[p + 1] - word_begins[p], LEVELS + 1), dtype=np.int64)
        for words, stats in zip(rows["words"], rows["stats"]):
            total[np.frombuffer(words, "<i8") - word_begins[p]] += np.frombuffer(stats, "<u4").reshape(-1, LEVELS + 1)
        save_array(f"{folder}/stats-{p}", total.astype("<u4"), TaskContext.get().taskAttemptId())
        after = total[:, LEVELS]
        return pd.DataFrame({"part": [p], "levels": [[*_levels(after), int((after >= LEVELS).sum()), int(after.sum())]]})

    sizes = {r["bucket"]: r for r in merged.where("part = -1").select("bucket", "size", "levels").collect()}
    after = stored(merged.where("part >= 0").groupBy("part").applyInPandas(add, "part int, levels array<long>"), folder, "after").collect()
    added = lambda rows, n: [sum(x) for x in zip([0] * n, *[r["levels"] for r in rows])]
    return ([sizes[b]["size"] if b in sizes else 0 for b in range(buckets)], added(sizes.values(), LEVELS + 1), added(after, LEVELS + 3))


class PairModel:
    """The stored model: probabilities of words given the word before."""

    def __init__(self, folder: str, word_sizes: list[int], tokens: int, pair_sizes: list[int], pair_levels: list[int], after_levels: list[int]):
        self.folder, self.tokens, self.word_sizes, self.pair_sizes = folder, tokens, word_sizes, pair_sizes
        self.vocabulary = sum(word_sizes)
        self.pair_discounts, self.after_discounts = discounts(pair_levels), discounts(after_levels)
        self.after_total = after_levels[-1]
        freed = float(self.after_discounts[1:] @ [after_levels[0], after_levels[1], after_levels[-2]]) if self.after_total else 0.0
        self.new_word = (freed / self.after_total if self.after_total else 1.0) / (self.vocabulary + 1)

    def log_probabilities(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Base-10 logarithm of each token's probability, and its count in training. The tokens are those of whole texts."""
        words = opened_table(f"{self.folder}/words", tuple(self.word_sizes))
        pairs = opened_table(f"{self.folder}/pairs", tuple(self.pair_sizes))
        numbers, counts = words.find(tokens)
        stats = self._stats(words, numbers)
        after = stats[:, LEVELS]
        alone = np.maximum(after - self.after_discounts[np.minimum(after, LEVELS)], 0) / max(self.after_total, 1) + self.new_word
        before, known = np.roll(counts, 1), (np.roll(numbers, 1) >= 0) & (numbers >= 0)
        seen = np.zeros(len(tokens), np.int64)
        seen[known] = pairs.find(_pairs(numbers)[known])[1]
        freed = np.roll(stats[:, :LEVELS], 1, axis=0) @ self.pair_discounts[1:]
        share = np.maximum(seen - self.pair_discounts[np.minimum(seen, LEVELS)], 0)
        mixed = np.where(before > 0, (share + freed * alone) / np.maximum(before, 1), alone)
        return np.log10(mixed), counts

    def _stats(self, words: CountTable, numbers: np.ndarray) -> np.ndarray:
        out = np.zeros((len(numbers), LEVELS + 1), np.int64)
        part = np.searchsorted(words.begins, numbers, side="right") - 1
        for p in np.unique(part[numbers >= 0]).tolist():
            at = np.flatnonzero((part == p) & (numbers >= 0))
            out[at] = _mapped_stats(f"{self.folder}/pairs/stats-{p}")[numbers[at] - words.begins[p]]
        return out


@lru_cache(maxsize=100_000)
def _mapped_stats(path: str) -> np.ndarray:
    return mapped_array(path, "<u4").reshape(-1, LEVELS + 1)


def train(docs: DataFrame, folder: str) -> PairModel:
    """Count the words and word pairs of every text of `docs` (doc_id, text) and store the model below `folder`."""
    buckets = max(1, docs.rdd.getNumPartitions())
    sizes, tokens = _store_words(_counted(docs, buckets), f"{folder}/words", buckets)
    begins = np.concatenate([[0], np.cumsum(sizes)]).tolist()
    return PairModel(folder, sizes, tokens, *_store_pairs(_counted(docs, buckets, (f"{folder}/words", sizes)), f"{folder}/pairs", buckets, begins))


def score_texts(docs: DataFrame, model: PairModel) -> DataFrame:
    """Score each row of `docs` (doc_id, text) by the model and by smoothed word frequencies.

    One row per row: doc_id, n_tokens (words and the end), n_known (tokens seen
    in training), base_score and score, the base-10 logarithms of the text's
    probability. A missing or empty text is the end alone. Other columns are ignored.
    """
    def score(batches):
        for doc_ids, tokens, lengths in _steps(batches):
            logs, counts = model.log_probabilities(tokens)
            base = np.log10((counts + 0.5) / (model.tokens + 0.5 * (model.vocabulary + 1)))
            begins = np.cumsum(lengths) - lengths
            yield pa.RecordBatch.from_arrays([doc_ids, pa.array(lengths), pa.array(np.add.reduceat((counts > 0).astype(np.int64), begins)),
                                              pa.array(np.add.reduceat(base, begins)), pa.array(np.add.reduceat(logs, begins))],
                                             names=["doc_id", "n_tokens", "n_known", "base_score", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, SCORES)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training: one in five, by the checksum of its id. Documents without an id are not."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 1, F.lit(False))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document of the corpus by a model of the documents that are not held out."""
    docs = corpus_table(spark, tables_dir, "documents")
    model = train(docs.where(~held_out(F.col("doc_id"))), run_folder(spark, "language-model"))
    return score_texts(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "n_tokens", "n_known",
                                           F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")
