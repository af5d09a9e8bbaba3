import os
import random
import zlib
from collections import defaultdict

import numpy as np

from leadfunnel.llm.packing import cut, pack_documents, successor_sweep
from leadfunnel.llm.tokens import TextEncoder, vocabulary_path


def plain_ids(texts):
    from tokenizers import Tokenizer
    t = Tokenizer.from_file(vocabulary_path())
    return [t.encode(x or "", add_special_tokens=False).ids for x in texts]


def test_word_lookup_gives_the_ids_of_the_whole_text():
    rng = random.Random(3)
    texts = ["".join(rng.choice(" \n\t \x1c\x85　ab1'sé.,<|中\rł") for _ in range(rng.randint(0, 30))) for _ in range(20_000)]
    texts += [None, "", "<|endoftext|> is text", "it's  a   long\n\n text \n", " lead", "a" * 5000]
    encoded = TextEncoder(vocabulary_path()).encode(texts)
    assert [np.frombuffer(x, "<u4").tolist() for x in encoded] == plain_ids(texts)


def test_special_tokens_get_their_ids():
    rng = random.Random(4)
    texts = ["a <|endoftext|> b"] + ["".join(rng.choices(["<|endoftext|>", "<|", "|>", " ", "\n", "one", "1", ".", "é"], k=12)) for _ in range(2_000)]
    encoded = [np.frombuffer(x, "<u4").tolist() for x in TextEncoder(vocabulary_path()).encode(texts)]
    assert encoded[0] == [64, 220, 50256, 275] and encoded == plain_ids(texts)


def test_documents_are_cut_with_a_shorter_first_piece():
    assert cut(1, 8) == [(0, 1)]
    assert cut(8, 8) == [(0, 8)]
    assert cut(19, 8) == [(0, 3), (3, 8), (11, 8)]


def best_fit_decreasing(lengths, capacity):
    rooms = []
    for n in sorted(lengths, reverse=True):
        fitting = [i for i, room in enumerate(rooms) if room >= n]
        if fitting:
            rooms[min(fitting, key=rooms.__getitem__)] -= n
        else:
            rooms.append(capacity - n)
    return sorted(rooms)


def test_sweep_equals_one_by_one_best_fit():
    rng = random.Random(5)
    for _ in range(200):
        capacity = rng.randint(1, 40)
        lengths = [rng.randint(1, capacity) for _ in range(rng.randint(0, 80))] + [1] * rng.randint(0, 50)
        used, ranks = defaultdict(list), defaultdict(set)
        counts = {n: lengths.count(n) for n in set(lengths)}
        for length, rank, n, each, sequence, offset in successor_sweep(counts, capacity):
            for i in range(n):
                assert rank + i not in ranks[length]
                ranks[length].add(rank + i)
                used[sequence + i // each].append((offset + i % each * length, length))
        assert {k: len(v) for k, v in ranks.items()} == counts
        for places in used.values():
            places.sort()
            assert all(a + n == b for (a, n), (b, _) in zip(places, places[1:])) and places[0][0] == 0
        assert sorted(capacity - sum(n for _, n in p) for p in used.values()) == best_fit_decreasing(lengths, capacity)


def test_packed_documents_restore_every_text(spark):
    texts = ["one two three " * k for k in (1, 2, 3, 50, 50, 50, 400)] + [None, "", "x"]
    rows = [(i, t, "extra", 7) for i, t in enumerate(texts)] + [(3, texts[3], "repeated", 7), (None, "no id", "n", 7)]
    df = spark.createDataFrame(rows, "doc_id long, text string, length string, batch int").repartition(3)
    out = pack_documents(df, capacity=64).collect()
    docs, sequences = defaultdict(dict), defaultdict(list)
    for r in out:
        docs[r["doc_id"]].setdefault((r["piece"], r["start"]), []).append(bytes(r["ids"]))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
        assert len(r["ids"]) == 4 * r["length"] <= 4 * 64
    for i, want in enumerate(plain_ids(texts)):
        got = b"".join(v[0] for _, v in sorted(docs[i].items()))
        assert np.frombuffer(got, "<u4").tolist() == [*want, 0]
    assert all(len(v) == 2 for v in docs[3].values()) and None in docs
    for places in sequences.values():
        places.sort()
        assert places[0][0] == 0 and all(a + n == b for (a, n), (b, _) in zip(places, places[1:]))
        assert sum(n for _, n in places) <= 64


def test_packing_an_empty_table_gives_no_rows(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_checksums_over_the_corpus(spark, data_root):
    from leadfunnel.llm.packing import packed_documents
    folder = os.path.join(data_root, "odd") if os.path.isdir(os.path.join(data_root, "odd")) else os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    crcs = sorted(zlib.crc32(np.array([*ids, 0], "<u4").tobytes()) for ids in plain_ids([d["text"] for d in docs])
                  if len(ids) < 2048)
    out = packed_documents(spark, folder).collect()
    whole = {(r["doc_id"], r["start"]) for r in out}
    assert len(whole) <= len(out)
    assert set(crcs) <= {r["ids_crc32"] for r in out}
