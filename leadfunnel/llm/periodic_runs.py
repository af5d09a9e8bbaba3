"""Stretches of words that repeat with a fixed period ("runs"), and texts without the repeats.

A run is as long as its period holds. Its period is spelled by a Lyndon word,
one smaller than all its own endings, under the order of the words or under the
reverse order. So it is enough to know the longest Lyndon word at each position
under both orders, and to extend it to both sides as far as the period holds.

The Lyndon words come from the first phase of Baier's suffix sorting: positions
are grouped by the word that starts there, and the groups are worked off from
the highest down. Each position of the highest group is appended to the position
before it, which moves on to a new group just above its old one.

Both steps only see words whose surroundings occur twice in the text, since all
words of a run have that. Other texts are left as they are.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 12
# Words that are worked on at once (a longer text is worked on alone).
WORDS_PER_STEP = 500_000
FOUND = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
# Mixes the numbers of neighbouring words into one number.
MIX = np.uint64(0x9E3779B97F4A7C15)


def repeated_surroundings(words: np.ndarray, texts: np.ndarray, window: int) -> np.ndarray:
    """Which words lie in a stretch of `window` words that occurs twice or more in the same text."""
    near = np.zeros(len(words), dtype=bool)
    n = len(words) - window + 1
    if n < 2:
        return near
    mixed = texts[:n].astype(np.uint64)
    for k in range(window):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * MIX + words[k:k + n].astype(np.uint64)
    _, inverse, counts = np.unique(mixed, return_inverse=True, return_counts=True)
    begins = np.flatnonzero((counts[inverse] > 1) & (texts[:n] == texts[window - 1:]))
    change = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(change, begins, 1)
    np.add.at(change, begins + window, -1)
    return np.cumsum(change[:-1]) > 0


def lyndon_lengths(symbols: np.ndarray) -> np.ndarray:
    """Length of the longest Lyndon word that starts at each position.

    Symbols are numbers above 0; zeros separate independent stretches, and the
    first symbol must be one.
    """
    distinct, group = np.unique(symbols, return_inverse=True)
    by_symbol = np.argsort(group, kind="stable")
    members = [a.tolist() for a in np.split(by_symbol, np.cumsum(np.bincount(group))[:-1])]
    group_of, lower, upper = group.tolist(), list(range(-1, len(distinct) - 1)), list(range(1, len(distinct) + 1))
    length, before = [1] * len(symbols), list(range(-1, len(symbols)))
    top = len(distinct) - 1
    while top > 0:
        mine = [i for i in members[top] if group_of[i] == top]
        members[top] = []
        if mine:
            width, appended = length[mine[0]], {}
            for i in mine:
                j = before[i]
                before[i + width] = j
                if group_of[j]:
                    length[j] += width
                    appended[j] = appended.get(j, 0) + 1
            moved: dict[tuple[int, int], list[int]] = {}
            for j, times in appended.items():
                moved.setdefault((group_of[j], times), []).append(j)
            old = below = 0
            for (g, _), positions in sorted(moved.items()) if len(moved) > 1 else moved.items():
                # Groups of one origin stand above it, those with more appended words higher.
                old, below = g, below if g == old else g
                new, above = len(members), upper[below]
                members.append(positions)
                lower.append(below)
                upper.append(above)
                upper[below] = lower[above] = new
                for j in positions:
                    group_of[j] = new
                below = new
        top = lower[top]
    return np.array(length)


class Matches:
    """How far the text at two positions agrees, forwards or backwards."""

    def __init__(self, symbols: np.ndarray):
        # Numbers of all stretches of 1, 2, 4, ... symbols, until no stretch occurs twice.
        self.numbers, names = [], np.unique(symbols, return_inverse=True)[1]
        while len(names) and names.max() + 1 < len(names):
            self.numbers.append(names)
            half = 1 << len(self.numbers) - 1
            if len(names) <= half:
                break
            names = np.unique(names[:-half] * len(symbols) + names[half:], return_inverse=True)[1]

    def count(self, a: np.ndarray, b: np.ndarray, backwards: bool = False) -> np.ndarray:
        """Symbols that agree from `a` and `b` on (a < b)."""
        found = np.zeros(len(a), dtype=np.int64)
        for level in reversed(range(len(self.numbers))):
            names, size = self.numbers[level], 1 << level
            x, y = (a - found - size + 1, b - found - size + 1) if backwards else (a + found, b + found)
            inside = (x >= 0) & (y < len(names))
            found += size * (inside & (names[np.where(inside, x, 0)] == names[np.where(inside, y, 0)]))
        return found


def runs_between_separators(symbols: np.ndarray, min_words: int) -> np.ndarray:
    """All runs as rows (start, length, period), sorted. Zeros separate stretches and stand at both ends."""
    words = symbols > 0
    # No separator equals another one.
    matches = Matches(np.where(words, symbols, -np.arange(len(symbols))))
    found = []
    for ordered in (symbols, np.where(words, symbols.max() + 1 - symbols, 0)):
        start = np.flatnonzero(words)
        period = lyndon_lengths(ordered)[start]
        after = matches.count(start, start + period)
        ahead = matches.count(start - 1, start + period - 1, backwards=True)
        length = ahead + period + after
        kept = length >= np.maximum(2 * period, min_words)
        found.append(np.stack([start - ahead, length, period], axis=1)[kept])
    return np.unique(np.concatenate(found), axis=0)


def runs_of_texts(words: np.ndarray, texts: np.ndarray, min_words: int) -> np.ndarray:
    """All runs in the numbered `words` of several texts, as rows (start, length, period)."""
    near = np.flatnonzero(repeated_surroundings(words, texts, max(1, (min_words + 1) // 2)))
    if not len(near):
        return np.empty((0, 3), dtype=np.int64)
    gap = np.concatenate([[True], (np.diff(near) > 1) | (np.diff(texts[near]) != 0)])
    at = np.arange(len(near)) + np.cumsum(gap)
    symbols, origin = np.zeros(at[-1] + 2, dtype=np.int64), np.zeros(at[-1] + 2, dtype=np.int64)
    symbols[at], origin[at] = words[near] + 1, near
    runs = runs_between_separators(symbols, min_words)
    runs[:, 0] = origin[runs[:, 0]]
    return runs


def _described(ids: list, texts: list[list[bytes]], min_words: int) -> pa.RecordBatch:
    """One row per text, given as lists of words."""
    ends = np.cumsum([len(t) for t in texts])
    begins = np.concatenate([[0], ends[:-1]]).astype(np.int64)
    every = np.empty(ends[-1], dtype=object)
    every[:] = [w for t in texts for w in t]
    numbers = np.repeat(np.arange(len(texts)), ends - begins)
    runs = runs_of_texts(pd.factorize(every)[0], numbers, min_words)
    start, length, period = runs.T
    repeats = np.zeros(ends[-1] + 1, dtype=np.int64)
    np.add.at(repeats, start + period, 1)
    np.add.at(repeats, start + length, -1)
    kept, text = np.cumsum(repeats[:-1]) == 0, numbers[start]
    changed = set(text.tolist())
    collapsed = [b" ".join(every[b:e][kept[b:e]] if i in changed else t)
                 for i, (t, b, e) in enumerate(zip(texts, begins, ends))]
    spans = pa.StructArray.from_arrays([pa.array(start - begins[text]), pa.array(length), pa.array(period)],
                                       ["start", "length", "period"])
    offsets = np.searchsorted(text, np.arange(len(texts) + 1)).astype(np.int32)
    return pa.RecordBatch.from_arrays(
        [pa.array(ids, pa.int64()), pa.array(ends - begins, pa.int64()), pa.ListArray.from_arrays(offsets, spans),
         pa.array(collapsed, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "runs", "collapsed"])


def periodic_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """The runs in the texts of `docs` (doc_id, text) and the texts with each run cut down to one period.

    Words are separated by ASCII white space. A run has at least `min_words`
    words and two periods. One row per row of `docs`: doc_id, n_words, runs
    (start, length and smallest period in words, sorted) and collapsed, the kept
    words joined by blanks. A missing text has no words; repeated rows are
    judged each; an empty table gives no rows; other columns are ignored.
    """
    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts, waiting = [], [], 0
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                words = (text.as_py() or b"").split()
                ids.append(doc_id)
                texts.append(words)
                waiting += len(words)
                if waiting >= WORDS_PER_STEP:
                    yield _described(ids, texts, min_words)
                    ids, texts, waiting = [], [], 0
            if ids:
                yield _described(ids, texts, min_words)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(find, FOUND)


def run_summary(docs: DataFrame) -> DataFrame:
    """Number of runs and the longest run of each document, with checksums of all its runs and of the text without repeats."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.when(F.size("runs") > 0, F.concat(F.array_join(lines, "\n"), F.lit("\n"))).otherwise("")
    found = periodic_runs(docs).withColumn("longest", longest)
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"), "longest.length",
        (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(listed.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
