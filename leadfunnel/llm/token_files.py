"""Token-id files in which each document is a zstandard frame of its own.

A file holds, for documents in ascending id order, one independent frame per
document, then two frames that zstandard decoders skip: the document ids, and
the seek table of the public seekable zstandard format (compressed size,
decompressed size and checksum of each frame). A reader looks up a document in
the seek table, decompresses that frame only, and verifies its checksum.
"""

from __future__ import annotations

import struct
import uuid
from bisect import bisect_left
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .storage import corpus_table, run_folder, stored
from .tokens import END_ID, ID_BYTES, text_encoder, vocabulary_path

DOCUMENTS_PER_FILE = 10_000
TEXTS_PER_STEP = 2048
COMPRESSION_LEVEL = 1
# Constants of the seekable format.
SKIPPABLE_IDS, SKIPPABLE_TABLE, SEEKABLE_MAGIC, HAS_CHECKSUMS = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1, 0x80
ENTRY = np.dtype([("size", "<u4"), ("plain", "<u4"), ("checksum", "<u4")])
# A document without an id is stored under this one.
NO_ID = -2**63

FRAMES = "file int, doc_id long, frame binary, plain long, checksum long"
MANIFEST = "file int, path string, documents long, ids long"
TOKENS = "doc_id long, start long, n_tokens long, ids binary"


def checksum(data: bytes) -> int:
    """The format's checksum: the low 32 bits of XXH64."""
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


def opened(path: str) -> tuple[pafs.FileSystem, str]:
    """File system and path for a plain path or a URI, such as file:, hdfs: or s3:."""
    if "://" not in path and not path.startswith("file:"):
        return pafs.LocalFileSystem(), path
    return pafs.FileSystem.from_uri(path)


def write_file(path: str, frames: Iterable[tuple[int, bytes, int, int]]) -> tuple[int, int]:
    """Write (doc_id, frame, decompressed size, checksum) to a new file; returns its documents and ids.

    The file gets its name only when it is complete, so a repeated task replaces it as a whole.
    """
    fs, target = opened(path)
    fs.create_dir(target.rpartition("/")[0], recursive=True)
    part = f"{target}.{uuid.uuid4().hex}.part"
    doc_ids, table = [], []
    with fs.open_output_stream(part) as out:
        for doc_id, frame, plain, check in frames:
            out.write(frame)
            doc_ids.append(doc_id)
            table.append((len(frame), plain, check))
        ids = np.array(doc_ids, dtype="<i8").tobytes()
        entries = np.array(table, dtype=ENTRY)
        footer = struct.pack("<IBI", len(table), HAS_CHECKSUMS, SEEKABLE_MAGIC)
        out.write(struct.pack("<II", SKIPPABLE_IDS, len(ids)) + ids)
        out.write(struct.pack("<II", SKIPPABLE_TABLE, entries.nbytes + len(footer)) + entries.tobytes() + footer)
    fs.move(part, target)
    return len(table), int(entries["plain"].sum(dtype=np.int64)) // ID_BYTES


class TokenFile:
    """Random access to the documents of one file."""

    def __init__(self, path: str):
        fs, target = opened(path)
        self.file = fs.open_input_file(target)
        end = self.file.size()
        footer = self.file.read_at(9, end - 9)
        n, _, magic = struct.unpack("<IBI", footer)
        if magic != SEEKABLE_MAGIC:
            raise ValueError(f"{path} has no seek table")
        at = end - 9 - n * ENTRY.itemsize
        self.table = np.frombuffer(self.file.read_at(n * ENTRY.itemsize, at), dtype=ENTRY)
        self.doc_ids = np.frombuffer(self.file.read_at(8 * n, at - 8 - 8 * n), dtype="<i8")
        self.begins = np.concatenate([[0], np.cumsum(self.table["size"], dtype=np.int64)])
        self.starts = np.concatenate([[0], np.cumsum(self.table["plain"], dtype=np.int64)]) // ID_BYTES
        self.reader = zstandard.ZstdDecompressor()

    def __enter__(self) -> TokenFile:
        return self

    def __exit__(self, *_) -> None:
        self.file.close()

    def frame(self, i: int) -> bytes:
        """The ids of the file's document number `i`, verified."""
        data = self.reader.decompress(self.file.read_at(int(self.table["size"][i]), int(self.begins[i])),
                                      max_output_size=int(self.table["plain"][i]))
        if checksum(data) != self.table["checksum"][i]:
            raise ValueError(f"document {self.doc_ids[i]} doesn't match its checksum")
        return data

    def find(self, doc_id: int) -> Iterator[bytes]:
        """The ids of each document stored under `doc_id`."""
        i = bisect_left(self.doc_ids, doc_id)
        while i < len(self.doc_ids) and self.doc_ids[i] == doc_id:
            yield self.frame(i)
            i += 1


def _frames(docs: DataFrame, bounds: list[int], vocabulary: str) -> DataFrame:
    """A compressed frame per row of `docs` (doc_id, text), with the number of the file it belongs to."""
    def encode(batches):
        encoder, packer, edges = text_encoder(vocabulary), zstandard.ZstdCompressor(COMPRESSION_LEVEL), np.array(bounds)
        end = np.array([END_ID], dtype="<u4").tobytes()
        for whole in batches:
            for at in range(0, whole.num_rows, TEXTS_PER_STEP):
                batch = whole.slice(at, TEXTS_PER_STEP)
                doc_ids = batch.column(0).fill_null(NO_ID).to_numpy()
                ids = [x + end for x in encoder.encode(batch.column(1).to_pylist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.searchsorted(edges, doc_ids, side="left"), pa.int32()), pa.array(doc_ids),
                     pa.array([packer.compress(x) for x in ids], pa.binary()), pa.array([len(x) for x in ids], pa.int64()),
                     pa.array([checksum(x) for x in ids], pa.int64())], names=["file", "doc_id", "frame", "plain", "checksum"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, FRAMES)


def _file_bounds(docs: DataFrame, documents_per_file: int) -> list[int]:
    """Document ids that cut the table into files of about equal numbers of documents."""
    files = -(-docs.count() // documents_per_file)
    if files < 2:
        return []
    shares = [i / files for i in range(1, files)]
    found = docs.select(F.percentile_approx(F.col("doc_id").cast("long"), shares, 20 * files).alias("b")).first()["b"]
    return sorted(set(found or []))


def write_tokens(docs: DataFrame, folder: str, vocabulary: str | None = None,
                 documents_per_file: int = DOCUMENTS_PER_FILE) -> DataFrame:
    """Encode the whole texts of `docs` (doc_id, text) into token files below `folder`; returns the list of files.

    Documents lie in ascending id order within and across files. A missing or
    empty text is one end id; rows with equal ids are all stored, next to each
    other; rows without an id come first; an empty table gives no files.
    """
    bounds = _file_bounds(docs, documents_per_file)

    def write(batches):
        def rows():
            for b in batches:
                yield from zip(*(b.column(i).to_pylist() for i in range(5)))

        row, source = None, rows()
        row = next(source, None)
        while row:
            number = row[0]

            def of_file():
                nonlocal row
                while row and row[0] == number:
                    yield row[1:]
                    row = next(source, None)

            path = f"{folder}/tokens-{number:06d}.zst"
            n, ids = write_file(path, of_file())
            yield pa.RecordBatch.from_pylist([{"file": number, "path": path, "documents": n, "ids": ids}],
                                             schema=pa.schema([("file", pa.int32()), ("path", pa.string()),
                                                               ("documents", pa.int64()), ("ids", pa.int64())]))

    frames = _frames(docs, bounds, vocabulary_path(vocabulary))
    placed = frames.repartitionById(len(bounds) + 1, F.col("file")).sortWithinPartitions("file", "doc_id", "checksum")
    return stored(placed.mapInArrow(write, MANIFEST), folder, "files")


def read_tokens(files: DataFrame) -> DataFrame:
    """Every document of the listed files: doc_id, start (ids of all documents before it), n_tokens and ids.

    `ids` are little-endian unsigned 32-bit integers. A damaged frame fails the read.
    """
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    # One row per file.
    located = files.select("path", F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("start"))

    def read(batches):
        for b in batches:
            for path, start in zip(b.column(0).to_pylist(), b.column(1).to_pylist()):
                with TokenFile(path) as f:
                    for at in range(0, len(f.doc_ids), TEXTS_PER_STEP):
                        span = slice(at, min(at + TEXTS_PER_STEP, len(f.doc_ids)))
                        data, doc_ids = [f.frame(i) for i in range(span.start, span.stop)], f.doc_ids[span]
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(doc_ids, mask=doc_ids == NO_ID), pa.array(f.starts[span] + start),
                             pa.array([len(x) // ID_BYTES for x in data], pa.int64()), pa.array(data, pa.binary())],
                            names=["doc_id", "start", "n_tokens", "ids"])

    spread = max(1, files.count())
    return located.repartition(spread, "path").mapInArrow(read, TOKENS)


def tokenized_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the corpus as token files and list what they hold: position, length and checksum of each document."""
    files = write_tokens(corpus_table(spark, tables_dir, "documents"), f"{run_folder(spark, 'token-files')}")
    return read_tokens(files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
