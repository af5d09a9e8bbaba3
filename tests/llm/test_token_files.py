import zlib

import numpy as np
import pytest
import zstandard

from leadfunnel.llm.token_files import TokenFile, read_tokens, tokenized_documents, write_tokens
from leadfunnel.llm.tokens import TextEncoder, vocabulary_path

TEXTS = ["first text", None, "", "a longer text " * 300, "été\n\nzwei  Wörter", "same", "same"]


@pytest.fixture(scope="module")
def files(spark, tmp_path_factory):
    rows = [(10 * i, t, i) for i, t in enumerate(TEXTS)] + [(30, "another text under an id in use", 0), (None, "no id", 0)]
    df = spark.createDataFrame(rows, "doc_id long, text string, file int").repartition(3)
    return write_tokens(df, str(tmp_path_factory.mktemp("tokens")), documents_per_file=3)


def ids(text):
    return [*np.frombuffer(TextEncoder(vocabulary_path()).encode([text])[0], "<u4").tolist(), 0]


def test_round_trip_keeps_ids_order_and_positions(files):
    rows = sorted(read_tokens(files).collect(), key=lambda r: r["start"])
    assert files.count() > 1
    assert [r["doc_id"] for r in rows] == [None, 0, 10, 20, 30, 30, 40, 50, 60]
    at = 0
    for r in rows:
        assert r["start"] == at and len(r["ids"]) == 4 * r["n_tokens"]
        at += r["n_tokens"]
        if r["doc_id"] not in (None, 30):
            assert np.frombuffer(r["ids"], "<u4").tolist() == ids(TEXTS[r["doc_id"] // 10])


def test_one_document_is_read_alone_and_damage_is_noticed(files, tmp_path):
    path = files.orderBy("file").first()["path"]
    with TokenFile(path) as f:
        assert [np.frombuffer(x, "<u4").tolist() for x in f.find(0)] == [ids(TEXTS[0])]
        assert list(f.find(5)) == []
        begin = int(f.begins[1])
    data = bytearray(open(path, "rb").read())
    data[begin + 8] ^= 0xFF
    broken = tmp_path / "broken.zst"
    broken.write_bytes(data)
    with TokenFile(str(broken)) as f, pytest.raises((ValueError, zstandard.ZstdError)):
        list(f.find(int(f.doc_ids[1])))


def test_an_empty_table_gives_no_files(spark, tmp_path):
    files = write_tokens(spark.createDataFrame([], "doc_id long, text string"), str(tmp_path / "none"))
    assert files.count() == 0 and read_tokens(files).count() == 0


def test_positions_and_checksums_of_the_corpus(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").orderBy("doc_id").collect()
    want, at = [], 0
    for d in docs:
        data = np.array(ids(d["text"]), "<u4").tobytes()
        want.append((d["doc_id"], at, len(data) // 4, zlib.crc32(data)))
        at += len(data) // 4
    assert sorted(map(tuple, tokenized_documents(spark, folder).collect())) == want
