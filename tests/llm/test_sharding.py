import zlib
from collections import Counter

from leadfunnel.llm.sharding import sharded_documents, shuffled_shards


def places(df):
    return [(r["shard"], r["slot"]) for r in df.collect()]


def assert_even(found, rows, shards):
    """Shards differ by one row at most, and their slots have no gaps."""
    counts = Counter(shard for shard, _ in found)
    assert sum(counts.values()) == rows and set(counts) <= set(range(shards))
    assert max(counts.values()) - min(counts.get(s, 0) for s in range(shards)) <= 1
    assert sorted(found) == [(s, k) for s in sorted(counts) for k in range(counts[s])]


def test_rows_stay_whole_and_shards_even(spark):
    rows = [(i, f"text {i}" * (i % 50), "x", i) for i in range(997)]
    rows += [(None, None, None, None), (5, "", "y", 1), (7, "long " * 100_000, "z", 2)] + [(8, "repeated", "r", 3)] * 400
    df = spark.createDataFrame(rows, "doc_id long, text string, slot string, n int").repartition(7)
    out = shuffled_shards(df, 13, seed=3, bucket_bytes=20_000)
    assert out.columns == ["doc_id", "text", "n", "shard", "slot"]
    assert_even(places(out), len(rows), 13)
    assert Counter(tuple(r)[:3] for r in out.collect()) == Counter((a, b, d) for a, b, _, d in rows)
    assert shuffled_shards(df.limit(0), 3).collect() == []
    assert_even(places(shuffled_shards(df.limit(2), 5)), 2, 5)


def test_order_is_random_and_repeatable(spark, tmp_path):
    spark.range(4000).selectExpr("id as doc_id", "string(id) as text").write.parquet(str(tmp_path / "docs"))
    df = spark.read.parquet(str(tmp_path / "docs"))

    def order(seed):
        rows = shuffled_shards(df, 4, seed, bucket_bytes=5_000).collect()
        return [r["doc_id"] for r in sorted(rows, key=lambda r: (r["shard"], r["slot"]))]

    one = order(1)
    assert one == order(1) and one != order(2)
    # Neighbours in a shuffled list are a third of its length apart on average.
    apart = sum(abs(a - b) for a, b in zip(one, one[1:])) / len(one)
    assert 4000 / 3 * 0.9 < apart < 4000 / 3 * 1.1
    # Each quarter of the ids is spread over all shards.
    assert all(200 < sum(i < 1000 for i in one[k:k + 1000]) < 300 for k in range(0, 4000, 1000))


def test_documents_of_the_corpus(spark, data_root):
    folder = f"{data_root}/odd"
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    found = sharded_documents(spark, folder)
    assert_even(places(found), len(docs), 40)
    data = [(d["doc_id"], (d["text"] or "").encode()) for d in docs]
    assert Counter((r["doc_id"], r["size"], r["text_crc32"]) for r in found.collect()) == Counter(
        (i, len(b) + 16, zlib.crc32(b)) for i, b in data)
