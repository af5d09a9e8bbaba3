"""Counts of 64-bit keys, merged in parallel and stored as sorted arrays that workers map into memory.

Tasks count keys locally and pass on compressed blocks, one per bucket. A
bucket holds the keys of one range of mixed key bits, so buckets are equally
large however often single keys occur. Each bucket becomes two array files, the
sorted keys and their counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow.fs as pafs
import zstandard

from .token_files import opened

BLOCKS = "bucket int, keys binary, counts binary"
ODD = np.uint64(0x9E3779B97F4A7C15)


def bucket_of(keys: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket of each key."""
    return ((((keys * ODD) >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)).astype(np.int64)


def merged(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in ascending order with the sums of their counts."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    begins = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys[begins], np.add.reduceat(counts[order], begins) if len(keys) else counts[:0]


def blocks(keys: np.ndarray, counts: np.ndarray, buckets: int) -> Iterator[tuple[int, bytes, bytes]]:
    """Compressed (bucket, keys, counts) rows of the given counts."""
    keys, counts = merged(keys, counts)
    order = np.argsort(bucket_of(keys, buckets), kind="stable")
    keys, counts = keys[order], counts[order]
    edges = np.searchsorted(bucket_of(keys, buckets), np.arange(buckets + 1))
    packer = zstandard.ZstdCompressor(1)
    for b in np.flatnonzero(np.diff(edges)).tolist():
        part = slice(edges[b], edges[b + 1])
        steps = np.diff(keys[part], prepend=np.uint64(0))
        # Bytes of equal weight lie together, which compresses well.
        yield b, packer.compress(steps.view(np.uint8).reshape(-1, 8).T.tobytes()), packer.compress(counts[part].astype("<u4").tobytes())


def unpacked(keys: bytes, counts: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Keys and counts of one block."""
    reader = zstandard.ZstdDecompressor()
    steps = np.frombuffer(reader.decompress(keys), dtype=np.uint8).reshape(8, -1).T.copy().view("<u8").ravel()
    return np.cumsum(steps, dtype=np.uint64), np.frombuffer(reader.decompress(counts), dtype="<u4").astype(np.int64)


def merge_blocks(rows) -> tuple[np.ndarray, np.ndarray]:
    """The counts of one bucket from all of its blocks."""
    parts = [unpacked(k, c) for k, c in zip(rows["keys"], rows["counts"])]
    return merged(np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts]))


def save_array(path: str, array: np.ndarray, attempt: int) -> None:
    """Write an array file that appears under its name only when complete."""
    fs, target = opened(path)
    fs.create_dir(target.rpartition("/")[0], recursive=True)
    part = f"{target}.{attempt}.part"
    with fs.open_output_stream(part) as out:
        out.write(np.ascontiguousarray(array).data.cast("B") if len(array) else b"")
    fs.move(part, target)


def mapped_array(path: str, dtype: str) -> np.ndarray:
    """An array file, mapped into memory where the folder is mounted, else read."""
    fs, target = opened(path)
    if not fs.get_file_info(target).size:
        return np.zeros(0, dtype=dtype)
    if isinstance(fs, pafs.LocalFileSystem):
        return np.memmap(target, dtype=dtype, mode="r")
    with fs.open_input_file(target) as file:
        return np.frombuffer(file.read(), dtype=dtype)


class CountTable:
    """Looks up keys in the array files of all buckets; a key's number is its place in the whole table."""

    def __init__(self, folder: str, sizes: list[int]):
        self.folder, self.begins = folder, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
        self.keys = [mapped_array(f"{folder}/keys-{b}", "<u8") if n else None for b, n in enumerate(sizes)]
        self.counts = [mapped_array(f"{folder}/counts-{b}", "<u4") if n else None for b, n in enumerate(sizes)]

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and count of each key; -1 and 0 for unknown ones."""
        distinct, back = np.unique(keys, return_inverse=True)
        numbers, counts = np.full(len(distinct), -1, np.int64), np.zeros(len(distinct), np.int64)
        own = bucket_of(distinct, len(self.keys))
        order = np.argsort(own, kind="stable")
        edges = np.searchsorted(own[order], np.arange(len(self.keys) + 1))
        for b in np.flatnonzero(np.diff(edges)).tolist():
            if self.keys[b] is None:
                continue
            at = order[edges[b]:edges[b + 1]]
            place = np.minimum(np.searchsorted(self.keys[b], distinct[at]), len(self.keys[b]) - 1)
            known = self.keys[b][place] == distinct[at]
            numbers[at[known]] = self.begins[b] + place[known]
            counts[at[known]] = self.counts[b][place[known]]
        return numbers[back], counts[back]
