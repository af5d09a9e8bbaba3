"""Best-fit packing of documents into fixed-length training sequences.

Documents are ordered by length and open sequences by the room they have left.
Step by step, the longest documents still waiting go to the sequences whose
room is the next size up (their successor), documents that want the same
sequence are served by rank, the rooms are updated, and the next length
follows. This is best fit in decreasing order, which leaves few gaps.

Lengths are whole numbers up to the capacity, so documents of one length and
sequences with equal room are interchangeable. A step therefore moves a whole
run of documents, and the state of the sweep (`successor_sweep`) has a size
that depends on the capacity alone, not on the number of documents. The
documents are ranked and find their places in parallel.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .storage import corpus_table, run_folder, stored
from .tokens import END_ID, ID_BYTES, text_encoder, vocabulary_path

CAPACITY = 2048
PIECES = ("doc_id long, piece int, start long, length int, ids binary, "
          "batch int, batch_rank long")
SEATS = "length int, first_rank long, ranks long, per_sequence int, first_sequence long, first_offset int"
# Texts encoded before their pieces are passed on.
TEXTS_PER_STEP = 2048


def cut(n_ids: int, capacity: int) -> list[tuple[int, int]]:
    """Start and length of a document's pieces: full ones, after a first one that may be shorter."""
    first = n_ids % capacity or min(n_ids, capacity)
    starts = [0, *range(first, n_ids, capacity)]
    return [(a, b - a) for a, b in zip(starts, [*starts[1:], n_ids])]


def tokenized_pieces(docs: DataFrame, capacity: int, vocabulary: str) -> DataFrame:
    """Pieces of at most `capacity` ids of every row of `docs` (doc_id, text), each document ending with `END_ID`.

    `batch_rank` numbers the pieces of equal length within the input partition `batch`.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int32()),
                        ("ids", pa.binary()), ("batch", pa.int32()), ("batch_rank", pa.int64())])

    def pieces(batches):
        encoder, number, seen = text_encoder(vocabulary), TaskContext.get().partitionId(), Counter()
        end = np.array([END_ID], dtype="<u4").tobytes()
        for whole in batches:
            for at in range(0, whole.num_rows, TEXTS_PER_STEP):
                batch, rows = whole.slice(at, TEXTS_PER_STEP), []
                for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1).to_pylist())):
                    ids += end
                    for k, (start, n) in enumerate(cut(len(ids) // ID_BYTES, capacity)):
                        rows.append((doc_id, k, start, n, ids[start * ID_BYTES:(start + n) * ID_BYTES], number, seen[n]))
                        seen[n] += 1
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pieces, PIECES)


def successor_sweep(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Places for `counts[length]` documents of each length, as runs.

    A run (length, first_rank, ranks, per_sequence, first_sequence,
    first_offset) says: the documents of this length with ranks from
    `first_rank` on fill consecutive sequences, `per_sequence` in each, from
    `first_offset` on.
    """
    seats, opened = [], 0
    rooms: list[int] = []  # sizes of room that open sequences have, ascending
    runs: dict[int, list[tuple[int, int]]] = defaultdict(list)  # room: runs of (first sequence, sequences)

    def leave(room: int, first: int, n: int) -> None:
        if room and n:
            if not runs[room]:
                insort(rooms, room)
            runs[room].append((first, n))

    for length in sorted(counts, reverse=True):
        rank, waiting = 0, counts[length]
        while waiting:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                first, n = runs[room].pop()
                if not runs[room]:
                    rooms.pop(at)
            else:
                room, first, n = capacity, opened, -(-waiting // (capacity // length))
                opened += n
            each = room // length
            full = min(n, waiting // each)
            part = waiting - full * each if full < n else 0
            for sequences, k, begin in ((full, each, first), (1, part, first + full)):
                if sequences and k:
                    seats.append((length, rank, sequences * k, k, begin, capacity - room))
                    rank, waiting = rank + sequences * k, waiting - sequences * k
                    leave(room - k * length, begin, sequences)
            used = full + bool(part)
            leave(room, first + used, n - used)
    return seats


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add `sequence_id` and `offset` to stored pieces with `length`, `batch` and `batch_rank`.

    `pieces` must be a stored table, so that it is the same whenever it is read.
    """
    per_batch = pieces.groupBy("length", "batch").agg(F.count(F.lit(1)).alias("_n"))
    counts = {r["length"]: r["n"] for r in per_batch.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    seats = pieces.sparkSession.createDataFrame(successor_sweep(counts, capacity), SEATS)
    earlier = Window.partitionBy("length").orderBy("batch").rowsBetween(Window.unboundedPreceding, -1)
    before = per_batch.select("length", "batch", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    ranked = pieces.join(before, ["length", "batch"]).withColumn("_rank", F.col("batch_rank") + F.col("_before"))
    place = F.col("_rank") - F.col("first_rank")
    # The runs' number is bounded by the capacity.
    return (ranked.join(F.broadcast(seats), "length").where((place >= 0) & (place < F.col("ranks")))
            .withColumn("sequence_id", F.col("first_sequence") + F.floor(place / F.col("per_sequence")))
            .withColumn("offset", F.col("first_offset") + F.col("length") * (place % F.col("per_sequence")))
            .drop("batch", "batch_rank", "_before", "_rank", *[c.split()[0] for c in SEATS.split(", ")[1:]]))


def pack_documents(docs: DataFrame, capacity: int = CAPACITY, vocabulary: str | None = None) -> DataFrame:
    """Pack the texts of `docs` (doc_id, text) into as few sequences of at most `capacity` ids as best fit finds.

    One row per piece: doc_id, piece, start (the document's ids before it),
    length, ids (little-endian unsigned 32-bit), sequence_id and offset (the
    place in the sequence). Only documents longer than the capacity are cut.
    A missing or empty text is a document of one end id; repeated rows are
    packed each; an empty table gives no rows; other columns are ignored.
    """
    folder = run_folder(docs.sparkSession, "packing")
    pieces = stored(tokenized_pieces(docs, capacity, vocabulary_path(vocabulary)), folder, "pieces")
    return pack(pieces, capacity)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences, with a checksum of its ids."""
    placed = pack_documents(corpus_table(spark, tables_dir, "documents"))
    return placed.select("doc_id", "piece", "start", F.col("length").cast("long").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "sequence_id", F.col("offset").cast("long").alias("offset"))
