"""Benchmark passages in training documents, found with a positional inverted index.

The index lists, per segment of documents and per benchmark word, the positions
at which the word occurs. Benchmark items are cut into windows, and each window
is joined with the segments that hold its rarest word. There the search starts
from the positions of the window's rarest words, shifted by their places in the
window. Where the shifted lists meet, the window may begin, and the other words'
positions then decide: all in place is an exact match. If the rarest words are
only close to their places, it is a proximity match.

Words are known by 63 bits of their hash. A wrong match needs two different
words with one hash at the same place of otherwise equal windows.
"""

from __future__ import annotations

import string

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .storage import corpus_table, run_folder, stored

WINDOW_WORDS = 13
RAREST = 3
# Words by which the rarest ones may be off their places in a proximity match.
NEAR_WORDS = 4
# A document is contaminated from this share of benchmark words on.
CONTAMINATED_SHARE = 0.05
# Bits of the filter that tells which words the benchmark may have (8 MB, whatever the benchmark's size).
FILTER_BITS = 1 << 26
# Words that a task remembers with their hashes.
KNOWN_WORDS = 500_000
# Bits and bytes of one part of a bitmap, as Spark's bitmap functions cut it.
PART_BITS, PART_BYTES = 32_768, 4_096
# Word bytes are 0-9, a-z and everything beyond ASCII.
WORD_BYTES = bytes(b if b >= 128 or chr(b).isdigit() or "a" <= chr(b) <= "z" else 32 for b in range(256))
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
HASH_SEED = 42
OTHER, DOCUMENTS = -1, -2

INDEX = "segment long, term long, n long, positions binary, doc_ids array<long>, no_id array<boolean>"
MATCHES = "segment long, place int, doc_id long, n_words long, hits array<int>, exact array<long>, near array<long>"


def words_of(text: str | None) -> list[bytes]:
    """Words of a text, A-Z lower-cased: runs of ASCII letters, digits and characters beyond ASCII."""
    return (text or "").encode("utf-8", "surrogatepass").lower().translate(WORD_BYTES).split()


def terms_of(text: str) -> Column:
    """The hashes of a text's words, in order. The words are those of `words_of`."""
    lowered = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    words = F.filter(F.split(lowered, BETWEEN_WORDS), lambda w: w != "")
    return F.transform(words, lambda w: F.shiftrightunsigned(F.xxhash64(w), 1))


class Terms(dict):
    """The hash of each word that passes a filter, `OTHER` for all others. Remembers a bounded number of words."""

    def __init__(self, passing: bytes):
        super().__init__()
        self.passing = passing

    def __missing__(self, word: bytes) -> int:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        term = xxhash.xxh64_intdigest(word, HASH_SEED) >> 1
        bit = term % (8 * len(self.passing))
        self[word] = term = term if self.passing[bit >> 3] >> (bit & 7) & 1 else OTHER
        return term


def word_filter(items: DataFrame) -> bytes:
    """A bitmap of `FILTER_BITS` bits with those set that the terms of `items` (terms) fall on."""
    bits = items.select(F.explode("terms").alias("term")).select((F.col("term") % FILTER_BITS + 1).alias("bit"))
    parts = bits.groupBy(F.bitmap_bucket_number("bit").alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bitmap"))
    whole = bytearray(FILTER_BITS // 8)
    # At most FILTER_BITS / PART_BITS rows.
    for part in parts.collect():
        whole[(part["part"] - 1) * PART_BYTES:part["part"] * PART_BYTES] = part["bitmap"]
    return bytes(whole)


def index_documents(docs: DataFrame, passing: bytes) -> DataFrame:
    """The positions of each term that passes the filter (one row per segment and term), and a row with each segment's documents.

    Positions count the words of a segment, with one empty place after each document.
    """
    schema = pa.schema([("segment", pa.int64()), ("term", pa.int64()), ("n", pa.int64()), ("positions", pa.binary()),
                        ("doc_ids", pa.list_(pa.int64())), ("no_id", pa.list_(pa.bool_()))])
    shared = docs.sparkSession.sparkContext.broadcast(passing)

    def index(batches):
        number, terms = TaskContext.get().partitionId() << 32, Terms(shared.value)
        for k, batch in enumerate(batches):
            parts = [np.array([*map(terms.__getitem__, words_of(text.as_py())), OTHER], dtype=np.int64) for text in batch.column(1)]
            if not parts:
                continue
            flat = np.concatenate(parts)
            places = np.flatnonzero(flat != OTHER)
            places = places[np.argsort(flat[places], kind="stable")].astype("<i4")
            found, begins = np.unique(flat[places], return_index=True)
            lists = np.split(places, begins[1:]) if len(found) else []
            ends = np.cumsum([len(p) for p in parts]).astype("<i4")
            missing = batch.column(0).is_null().to_pylist()
            rows = [(number + k, DOCUMENTS, len(ends), ends.tobytes(), batch.column(0).fill_null(0).to_pylist(), missing)]
            rows += [(number + k, t, len(p), p.tobytes(), None, None) for t, p in zip(found.tolist(), lists)]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(index, INDEX)


def near_places(sought: np.ndarray, listed: np.ndarray | None, most: int) -> np.ndarray:
    """Which of the `sought` places have one of the `listed` (ascending) places at most `most` away."""
    if listed is None:
        return np.zeros(len(sought), dtype=bool)
    at = np.minimum(np.searchsorted(listed, sought - most), len(listed) - 1)
    return np.abs(listed[at] - sought) <= most


def search_segment(postings: dict[int, np.ndarray], ends: np.ndarray, windows: list[tuple]) -> tuple[np.ndarray, set, set]:
    """Positions inside exact matches, and the (document, window) pairs with exact and with proximity matches.

    `windows` lists windows as (number, terms, rarest terms).
    """
    at_place = np.full(int(ends[-1]) if len(ends) else 0, OTHER, dtype=np.int64)
    for term, places in postings.items():
        at_place[places] = term
    hit, exact, near = np.zeros(len(at_place), dtype=bool), set(), set()
    for number, terms, rarest in windows:
        if any(t not in postings for t in rarest.tolist()):
            continue
        order = terms.tolist()
        first, *others = [(t, order.index(t)) for t in rarest.tolist()]
        starts = postings[first[0]] - first[1]
        starts = starts[(starts >= 0) & (starts + len(terms) <= len(hit))]
        for term, place in others:
            starts = starts[near_places(starts + place, postings[term], NEAR_WORDS)]
        if not len(starts):
            continue
        doc = np.searchsorted(ends, starts, side="right")
        near.update((d, number) for d in np.unique(doc).tolist())
        places = starts[:, None] + np.arange(len(terms))
        whole = (at_place[places] == terms).all(axis=1)
        hit[places[whole]] = True
        exact.update((d, number) for d in np.unique(doc[whole]).tolist())
    return hit, exact, near - exact


def match_segment(index: pd.DataFrame, windows: pd.DataFrame) -> pd.DataFrame:
    """The matches of some windows (number, terms, rarest) in one segment of the index: a row per document."""
    own = index[index["term"] == DOCUMENTS].iloc[0]
    ends = np.frombuffer(own["positions"], dtype="<i4")
    postings = {t: np.frombuffer(p, dtype="<i4") for t, p in zip(index["term"], index["positions"]) if t != DOCUMENTS}
    hit, *pairs = search_segment(postings, ends, list(zip(windows["number"], windows["terms"], windows["rarest"])))
    exact, near = ([[] for _ in ends] for _ in pairs)
    for found, by_doc in zip(pairs, (exact, near)):
        for d, number in found:
            by_doc[d].append(number)
    begins = [0, *ends[:-1].tolist()]
    return pd.DataFrame({
        "segment": own["segment"], "place": np.arange(len(ends), dtype=np.int32),
        "doc_id": pd.array([None if none else i for i, none in zip(own["doc_ids"], own["no_id"])], dtype="Int64"),
        "n_words": ends - np.array(begins) - 1,
        "hits": [np.flatnonzero(hit[a:b]).astype(np.int32) for a, b in zip(begins, ends.tolist())], "exact": exact, "near": near})


def item_windows(items: DataFrame, frequency: DataFrame, window_words: int) -> DataFrame:
    """The windows of each item whose words all occur in the documents: item, window (an array of n, term).

    A window has `window_words` consecutive words; a shorter item is one window.
    `frequency` (term, n) says how often each term occurs in the documents.
    """
    placed = items.select("row", "item", F.posexplode("terms").alias("place", "term")).join(frequency, "term", "left")
    counted = placed.groupBy("row", "item").agg(F.array_sort(F.collect_list(F.struct("place", "n", "term"))).alias("words"))
    words = F.transform("words", lambda w: F.struct(w["n"].alias("n"), w["term"].alias("term")))
    begins = F.sequence(F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1)))
    cut = counted.select("item", words.alias("words"), begins.alias("begins")).select(
        "item", F.explode(F.transform("begins", lambda i: F.slice("words", i, window_words))).alias("window"))
    return cut.where(~F.exists("window", lambda w: w["n"].isNull())).distinct()


def match_windows(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> tuple[DataFrame, DataFrame]:
    """The windows that match in each row of `docs`, and the items of each window (number, item).

    The matches have a row per row of `docs`: segment and place (which name the
    row), doc_id, n_words, hits, the numbers of windows with exact and with only
    proximity matches, and contaminated.
    """
    folder = run_folder(docs.sparkSession, "decontamination")
    items = stored(benchmark.select(F.monotonically_increasing_id().alias("row"), F.col("item_id").cast("string").alias("item"),
                                    terms_of("text").alias("terms")), folder, "items")
    index = stored(index_documents(docs, word_filter(items)), folder, "index")
    postings = index.where(F.col("term") != DOCUMENTS)
    of_items = stored(item_windows(items, postings.groupBy("term").agg(F.sum("n").alias("n")), window_words), folder, "item-windows")
    windows = stored(of_items.select("window").distinct().withColumn("number", F.monotonically_increasing_id()), folder, "windows")
    rarest = F.slice(F.array_sort(F.array_distinct("window")), 1, RAREST)
    sought = windows.select("number", F.col("window.term").alias("terms"), rarest["term"].alias("rarest"))
    places = postings.select(F.col("segment").alias("within"), "term")
    candidates = sought.join(places, F.col("rarest")[0] == F.col("term")).select("within", "number", "terms", "rarest")
    found = index.groupBy("segment").cogroup(candidates.groupBy("within")).applyInPandas(match_segment, MATCHES)
    share = F.size("hits") >= CONTAMINATED_SHARE * F.col("n_words")
    return (found.withColumn("contaminated", (F.size("hits") > 0) & share),
            of_items.where(F.col("item").isNotNull()).join(windows, "window").select("number", "item"))


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Search each row of `docs` (doc_id, text) for windows of the items in `benchmark` (item_id, text).

    One row per row of `docs`: doc_id, n_words, hits (numbers of the words
    inside exact matches), items (ids of the items with exact matches, sorted
    as strings), near_items (those with proximity matches only) and
    contaminated. A missing text has no words. An item without an id counts for
    `hits` but is not listed.
    """
    found, window_items = match_windows(docs, benchmark, window_words)
    found = stored(found, run_folder(docs.sparkSession, "decontamination"), "matches")
    numbers = [found.select("segment", "place", F.explode(kind).alias("number"), F.lit(kind == "exact").alias("whole")) for kind in ("exact", "near")]
    pairs = numbers[0].union(numbers[1]).join(window_items, "number").groupBy("segment", "place", "item").agg(F.bool_or("whole").alias("whole"))
    collected = lambda condition, name: F.array_sort(F.collect_list(F.when(condition, F.col("item")))).alias(name)
    lists = pairs.groupBy("segment", "place").agg(collected(F.col("whole"), "items"), collected(~F.col("whole"), "near_items"))
    listed = lambda name: F.coalesce(name, F.array().cast("array<string>")).alias(name)
    return found.join(lists, ["segment", "place"], "left").select("doc_id", "n_words", "hits", listed("items"), listed("near_items"), "contaminated")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of `docs` whose text isn't contaminated, unchanged, also where ids are missing or repeat."""
    # A text is named by its hash here.
    found, _ = match_windows(docs.select(F.xxhash64("text").alias("doc_id"), "text"), benchmark)
    listed = found.where("contaminated").select(F.col("doc_id").alias("_text_key")).distinct()
    return docs.join(listed, F.xxhash64(docs["text"]) == listed["_text_key"], "left_anti")


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document of the corpus consists of benchmark passages, and of which items."""
    found = find_benchmark_passages(corpus_table(spark, tables_dir, "documents"), corpus_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", F.size("hits").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated",
                        F.size("near_items").cast("long").alias("n_near_items"))
