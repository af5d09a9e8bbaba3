import base64
import gzip
import hashlib
import random

import pyarrow as pa

from leadfunnel.llm.warc import archived_pages, read_archives, record, salvage, write_archives


def found(data):
    return list(salvage(pa.BufferReader(data), len(data)))


def test_records_behind_damage_are_recovered():
    rng = random.Random(8)
    # Made-up pages; their archives are damaged on purpose.
    parts = [record("response", f"urn:page:{i}", f"http://a.org/{i}", rng.randbytes(3000 + i)) for i in range(6)]
    parts[3] = gzip.decompress(parts[3])  # uncompressed records may be mixed in
    whole = b"".join(parts)
    assert [r["record_id"] for r in found(whole)] == [f"urn:page:{i}" for i in range(6)]
    begins = [sum(map(len, parts[:i])) for i in range(7)]
    for hurt in range(6):
        at = begins[hurt] + len(parts[hurt]) // 2
        for data in (whole[:at] + b"\x00\xff" + whole[at + 2:], whole[:at] + whole[at + 9:], whole[:at] + b"\x1f\x8b\x08WARC/1." + whole[at:]):
            rows = found(data)
            assert [r["record_id"] for r in rows if r["record_type"] != "gap"] == [f"urn:page:{i}" for i in range(6) if i != hurt]
            gaps = [r for r in rows if r["record_type"] == "gap"]
            assert len(gaps) == 1 and gaps[0]["offset"] == begins[hurt] and gaps[0]["problem"]
            assert sum(r["length"] for r in rows) == len(data)
    assert [r["record_type"] for r in found(whole[:begins[5] + 50])][-1] == "gap"
    assert found(b"") == [] and [r["record_type"] for r in found(b"no archive")] == ["gap"]


def plain_record(number, digest, payload=b"some text"):
    head = f"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <r{number}>\r\nWARC-Payload-Digest: {digest}\r\n"
    return head.encode() + b"Content-Length: %d\r\n\r\n" % len(payload) + payload + b"\r\n\r\n"


def test_digests_are_checked_by_their_label():
    text = b"some text"
    right = [f"{name}:{value}" for name in ("md5", "sha1", "sha256", "SHA-256")
             for d in [hashlib.new(name.lower().replace("-", ""), text).digest()]
             for value in (d.hex(), base64.b32encode(d).decode(), base64.b32encode(d).decode().rstrip("="))]
    right += [base64.b32encode(hashlib.sha1(text).digest()).decode(), "blake9:unknown"]
    data = b"".join(plain_record(i, d) for i, d in enumerate(right))
    assert [r["record_id"] for r in found(data)] == [f"r{i}" for i in range(len(right))]
    # Wrong on purpose.
    assert [r["record_type"] for r in found(plain_record(1, "md5:" + "0" * 32) + plain_record(2, "sha256:AAAA"))] == ["gap"]


def test_all_records_of_a_member_are_read():
    good = [plain_record(i, "sha1:" + hashlib.sha1(b"some text").hexdigest()) for i in range(4)]
    # The third record of the second member is damaged on purpose.
    data = gzip.compress(b"".join(good)) + gzip.compress(good[0] + good[1] + good[2].replace(b"text", b"tent") + good[3]) + gzip.compress(good[2])
    rows = found(data)
    assert [r.get("record_id") for r in rows] == ["r0", "r1", "r2", "r3", "r0", "r1", None, "r3", "r2"]
    assert sum(r["length"] for r in rows) == len(data) and rows[6]["problem"]


def test_pages_survive_the_round_trip(spark, tmp_path):
    rows = [(1, "http://a.org/ x\n", "same"), (2, None, "same"), (5, "u", "same"), (5, "u", "same"), (3, "u", None), (4, "u", ""),
            (6, "u", "é" * 50_000), (None, "u", "same")]
    pages = spark.createDataFrame([(*r, "clash") for r in rows], "page_id long, url string, html string, keeper string")
    files = write_archives(pages, str(tmp_path / "a"), archive_bytes=300)
    out = read_archives(files).collect()
    assert files.count() > 1 and len(out) == len(rows)
    kinds = sorted((r["record_id"], r["record_type"], r["refers_to"], r["payload_bytes"]) for r in out)
    p = "urn:page:"
    assert kinds == sorted([(p, "response", None, 4), (p + "1", "revisit", p + "5", 4), (p + "2", "revisit", p + "5", 4), (p + "3", "revisit", p + "4", 0),
                            (p + "4", "response", None, 0), (p + "5", "response", None, 4), (p + "5", "response", None, 4),
                            (p + "6", "response", None, 100_000)])
    assert next(r["payload"].decode() for r in out if r["record_id"] == p + "6") == "é" * 50_000
    assert write_archives(pages, str(tmp_path / "b"), least_bytes=5).agg({"records": "sum"}).first()[0] == len(rows)
    empty = write_archives(pages.limit(0), str(tmp_path / "c"))
    assert empty.count() == 0 and read_archives(empty).collect() == []


def test_digests_of_the_pages_table(spark, data_root):
    folder = f"{data_root}/odd"
    pages = spark.read.parquet(f"{folder}/pages.parquet").collect()
    want = sorted(((r["page_id"], len((r["html"] or "").encode()),
                    base64.b32encode(hashlib.sha1((r["html"] or "").encode()).digest()).decode()) for r in pages), key=str)
    got = archived_pages(spark, folder).collect()
    assert sorted(((r["page_id"], r["payload_bytes"], r["payload_digest"]) for r in got), key=str) == want
    last = {}
    for r in pages:
        if r["page_id"] is not None:
            last[r["html"] or ""] = max(r["page_id"], last.get(r["html"] or "", r["page_id"]))
    kinds = [(r["page_id"], "response", None) if r["page_id"] in (None, last[r["html"] or ""]) else (r["page_id"], "revisit", last[r["html"] or ""])
             for r in pages]
    assert sorted(((r["page_id"], r["record_type"], r["refers_to"]) for r in got), key=str) == sorted(kinds, key=str)
