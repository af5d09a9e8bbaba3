"""Web archives (WARC): writing pages, and reading archives that may be damaged.

The writer stores equal payloads once: one page keeps its response, the others
become revisit records that refer to it. Every record is a gzip member of its
own.

The reader checks each record: the member's own checksum, the version line, the
lengths, and the payload digest. When a check fails, it searches the bytes that
follow for the next member or version line at which a valid record begins, and
goes on there. The bytes in between are reported as a gap.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .storage import corpus_table, run_folder, stored
from .token_files import opened

CRLF, VERSION, GZIP = b"\r\n", b"WARC/1.", b"\x1f\x8b\x08"
VERSION_LINE = re.compile(rb"WARC/1\.\d\r\n")
DIGESTS = ("md5", "sha1", "sha256", "sha384", "sha512")
PAGE_ID = "urn:page:"
CAPTURED = "2020-01-01T00:00:00Z"
ARCHIVE_BYTES = 64 * 1024 * 1024
CHUNK = 64 * 1024
ROWS_PER_STEP = 256

FILES = "path string, records long, bytes long"
RECORDS = ("path string, offset long, length long, record_type string, record_id string, refers_to string, url string, "
           "payload_digest string, payload_bytes long, payload binary, problem string")


def payload_digest(payload: bytes) -> str:
    """Upper-case base32 of the SHA-1."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(kind: str, record_id: str, url: str | None, payload: bytes, refers_to: str | None = None) -> bytes:
    """One record as a gzip member. A revisit has the response's head but no payload."""
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = head + (payload if kind == "response" else b"")
    fields = {"WARC-Type": kind, "WARC-Record-ID": f"<{record_id}>", "WARC-Date": CAPTURED,
              "WARC-Target-URI": "".join((url or "").split()) or None, "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
              "WARC-Refers-To": refers_to and f"<{refers_to}>",
              "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if kind == "revisit" else None,
              "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    lines = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v)
    packer = zlib.compressobj(wbits=31)
    return packer.compress(b"WARC/1.1\r\n" + lines.encode("utf-8", "replace") + CRLF + block + 2 * CRLF) + packer.flush()


def _repeats(pages: DataFrame, least_bytes: int) -> DataFrame:
    """The pages (page_id, digest) whose payload another page with a larger id has too, with that id."""
    data = F.coalesce("html", F.lit("")).cast("binary")
    prints = pages.where(F.octet_length(data) >= least_bytes).select("page_id", F.sha1(data).alias("digest"))
    shared = prints.groupBy("digest").agg(F.max("page_id").alias("keeper"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return prints.join(shared, "digest").where(F.col("page_id") < F.col("keeper")).select("page_id", "digest", "keeper").distinct()


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write each row of `pages` (page_id, url, html) as a record into archives below `folder`; returns the list of files.

    Of pages with equal payloads of at least `least_bytes` bytes, the one with
    the largest page_id is a response and the others revisit it. Rows that
    repeat this page_id are responses too, as are rows without an id. A missing
    html is an empty payload. An archive ends once it has `archive_bytes`.
    """
    repeats = _repeats(pages, least_bytes)
    digest = F.sha1(F.coalesce("html", F.lit("")).cast("binary"))
    rows = pages.select(F.col("page_id").cast("long"), "url", "html", digest.alias("digest")).join(
        repeats, ["page_id", "digest"], "left").select("page_id", "url", "html", "keeper")

    def write(batches):
        task, number = TaskContext.get().partitionId(), 0
        out, records, size, path = None, 0, 0, ""

        def closed():
            out.close()
            fs.move(f"{target}.{attempt}.part", target)
            return pa.RecordBatch.from_pylist([{"path": path, "records": records, "bytes": size}])

        attempt = TaskContext.get().taskAttemptId()
        for batch in batches:
            for page_id, url, html, keeper in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None:
                    path = f"{folder}/pages-{task:06d}-{number:04d}.warc.gz"
                    fs, target = opened(path)
                    fs.create_dir(target.rpartition("/")[0], recursive=True)
                    out, records, size, number = fs.open_output_stream(f"{target}.{attempt}.part", compression=None), 0, 0, number + 1
                data = record("response" if keeper is None else "revisit", f"{PAGE_ID}{'' if page_id is None else page_id}", url,
                              (html or "").encode("utf-8", "surrogatepass"), keeper if keeper is None else f"{PAGE_ID}{keeper}")
                out.write(data)
                records, size = records + 1, size + len(data)
                if size >= archive_bytes:
                    yield closed()
                    out = None
        if out is not None:
            yield closed()

    return stored(rows.mapInArrow(write, FILES), folder, "files")


class Damaged(Exception):
    """A record that fails a check."""


def _member(file, at: int) -> tuple[bytes, int]:
    """The content and the end of the gzip member at `at`."""
    unpacker, parts = zlib.decompressobj(wbits=31), []
    while not unpacker.eof:
        data = file.read_at(CHUNK, at)
        if not data:
            raise Damaged("the member is cut off")
        try:
            parts.append(unpacker.decompress(data))
        except zlib.error as e:
            raise Damaged(str(e)) from e
        if len(parts) == 1 and not parts[0].startswith(VERSION[:len(parts[0])]):
            raise Damaged("the member holds no record")
        at += len(data) - len(unpacker.unused_data)
    return b"".join(parts), at


def _plain(file, at: int) -> tuple[bytes, int]:
    """The bytes and the end of the uncompressed record at `at`."""
    data = b""
    while (end := data.find(2 * CRLF)) < 0:
        more = file.read_at(CHUNK, at + len(data))
        if not more:
            raise Damaged("the header is cut off")
        data += more
    size = end + 4 + _length(_fields(data[:end])) + 4
    return file.read_at(size, at), at + size


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}


def _length(fields: dict[str, str]) -> int:
    value = fields.get("content-length", "")
    if not (value.isascii() and value.isdigit()):
        raise Damaged("there is no length")
    return int(value)


def _digest_fails(stated: str, payload: bytes) -> bool:
    """Whether a payload differs from its digest, stated as `algorithm:value` in base32 or hex. Unknown algorithms never fail."""
    label, _, value = stated.rpartition(":")
    name = (label or "sha1").lower().replace("-", "")
    if name not in DIGESTS:
        return False
    digest = hashlib.new(name, payload).digest()
    return value.upper().rstrip("=") not in (base64.b32encode(digest).decode().rstrip("="), digest.hex().upper())


def _parsed(data: bytes, at: int = 0) -> tuple[dict, int]:
    """The fields of the record at `at` and its end, or why it is damaged."""
    end = data.find(2 * CRLF, at)
    head = data[at:end if end >= 0 else None]
    if not VERSION_LINE.match(head + CRLF):
        raise Damaged("there is no version line")
    fields = _fields(head)
    begin = at + len(head) + 4
    end = begin + _length(fields)
    if data[end:end + 4] != 2 * CRLF:
        raise Damaged("the length is wrong")
    block = data[begin:end]
    http = fields.get("content-type", "").startswith("application/http")
    http_head, _, body = block.partition(2 * CRLF) if http else (b"", b"", block)
    kind = fields.get("warc-type")
    stated, size = fields.get("warc-payload-digest", ""), len(body)
    if kind == "revisit":
        length = _fields(http_head).get("content-length", "")
        body, size = None, int(length) if length.isdigit() else None
    elif stated and _digest_fails(stated, body):
        raise Damaged("the payload doesn't match its digest")
    bare = lambda v: v and v.strip("<>")
    return {"record_type": kind, "record_id": bare(fields.get("warc-record-id")), "refers_to": bare(fields.get("warc-refers-to")),
            "url": fields.get("warc-target-uri"), "payload_digest": stated.rpartition(":")[2] or None, "payload_bytes": size,
            "payload": body}, end + 4


def _all_parsed(data: bytes) -> list[dict]:
    """All valid records of an unpacked member, with a gap without length for each damaged stretch; fails without a valid one."""
    rows, at = [], 0
    while at < len(data):
        try:
            row, at = _parsed(data, at)
        except Damaged as e:
            following = VERSION_LINE.search(data, at + 1)
            at, row = following.start() if following else len(data), {"record_type": "gap", "problem": str(e)}
        if row["record_type"] != "gap" or not rows or rows[-1]["record_type"] != "gap":
            rows.append(row)
    if all(r["record_type"] == "gap" for r in rows):
        raise Damaged(rows[0]["problem"] if rows else "the member is empty")
    return rows


def read_records(file, at: int) -> tuple[list[dict], int]:
    """The valid records of the member or line that begins at byte `at`, and where it ends; else `Damaged`."""
    start = file.read_at(len(VERSION), at)
    if start.startswith(GZIP):
        data, end = _member(file, at)
    elif VERSION_LINE.match(file.read_at(10, at)):
        data, end = _plain(file, at)
    else:
        raise Damaged("neither a member nor a version line")
    return _all_parsed(data), end


def _starts(file, at: int, size: int) -> Iterator[int]:
    """Bytes from `at` on at which a member or a version line may begin."""
    while at < size:
        data = file.read_at(CHUNK + len(VERSION), at)
        found = [i for mark in (GZIP, VERSION) for i in _all(data, mark) if i < CHUNK]
        yield from (at + i for i in sorted(found))
        at += CHUNK


def _all(data: bytes, mark: bytes) -> Iterator[int]:
    i = data.find(mark)
    while i >= 0:
        yield i
        i = data.find(mark, i + 1)


def salvage(file, size: int) -> Iterator[dict]:
    """All valid records of an archive, and a row with the `problem` for each gap of bytes between them.

    Records of one gzip member share its offset; the first row has its length.
    """
    at, gap, problem = 0, None, ""
    while at < size:
        try:
            found, end = read_records(file, at)
        except Damaged as e:
            if gap is None:
                gap, problem = at, str(e)
            at = next(_starts(file, at + 1, size), size)
            continue
        if gap is not None:
            yield {"record_type": "gap", "offset": gap, "length": at - gap, "problem": problem}
            gap = None
        for i, row in enumerate(found):
            yield row | {"offset": at, "length": 0 if i else end - at}
        at = end
    if gap is not None:
        yield {"record_type": "gap", "offset": gap, "length": size - gap, "problem": problem}


def read_archives(files: DataFrame, payloads: bool = True) -> DataFrame:
    """The records of the archives whose `path` is listed in `files`, one archive per task, in order.

    Damaged stretches are rows of the type "gap" with their offset, length and
    problem. Without `payloads`, the payload column is empty.
    """
    schema = pa.schema([(name, {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[kind])
                        for name, kind in (x.split() for x in RECORDS.split(", "))])

    def read(batches):
        for batch in batches:
            for path in batch.column(0).to_pylist():
                fs, target = opened(path)
                with fs.open_input_file(target) as file:
                    rows = []
                    for row in salvage(file, file.size()):
                        rows.append(row | {"path": path} | ({} if payloads else {"payload": None}))
                        if len(rows) == ROWS_PER_STEP:
                            yield pa.RecordBatch.from_pylist(rows, schema=schema)
                            rows = []
                    yield pa.RecordBatch.from_pylist(rows, schema=schema)

    return files.select("path").repartition(max(1, files.count()), "path").mapInArrow(read, RECORDS)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, read the archives back, and list how each page is stored."""
    files = write_archives(corpus_table(spark, tables_dir, "pages"), run_folder(spark, "archives"))
    number = lambda c: F.nullif(F.substr(c, F.lit(len(PAGE_ID) + 1)), F.lit("")).cast("long")
    return read_archives(files, payloads=False).where("record_type != 'gap'").select(
        number(F.col("record_id")).alias("page_id"), "payload_bytes", "payload_digest", "record_type", number(F.col("refers_to")).alias("refers_to"))
