"""Packing against a plain best-fit loop, and token ids against the tokenizer itself."""

import os
import struct
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import tokenizers

from shelfsort.llm import jobs, packing

FILE = os.path.join(os.environ["TOKENIZER_DIR"], jobs.VOCABULARY)


def sequences_by_hand(lengths, capacity):
    open_ = []
    for length in sorted(lengths, reverse=True):
        fitting = [i for i, room in enumerate(open_) if room >= length]
        if fitting:
            open_[min(fitting, key=open_.__getitem__)] -= length
        else:
            open_.append(capacity - length)
    return Counter(open_)


@pytest.mark.parametrize("capacity,seed", [(10, 0), (64, 1), (64, 2), (100, 3), (1000, 4)])
def test_plan_equals_best_fit_decreasing(capacity, seed):
    rng = np.random.default_rng(seed)
    lengths = rng.integers(1, capacity + 1, 1500) if seed % 2 else (rng.random(1500) ** 3 * capacity).astype(int) + 1
    room = defaultdict(lambda: capacity)
    places = set()
    plan = packing.plan_sequences(Counter(lengths.tolist()), capacity)
    for length, n in Counter(lengths.tolist()).items():
        runs = plan[plan[:, 0] == length]
        for rank in range(n):
            _, first_rank, first, each, offset = runs[np.searchsorted(runs[:, 1], rank, "right") - 1]
            sequence, more = first + (rank - first_rank) // each, (rank - first_rank) % each
            room[sequence] -= length
            places |= {(sequence, offset + more * length + i) for i in range(length)}
    assert len(places) == lengths.sum()  # no overlaps, and with the next line no gaps
    assert all((s, i) in places for s, r in room.items() for i in range(capacity - r))
    assert Counter(room.values()) == sequences_by_hand(lengths, capacity)


def check(spark, rows, capacity=1024):
    table = spark.createDataFrame([(i, t, 5) for i, t in rows], "doc_id long, text string, length int")
    pieces = packing.packed_pieces(table, FILE, capacity=capacity).cache()
    tokenizer = tokenizers.Tokenizer.from_file(FILE)
    tokenizer.encode_special_tokens = True
    expected = Counter((i, (*tokenizer.encode(t or "", add_special_tokens=False).ids, 2)) for i, t in rows)
    documents = defaultdict(list)
    for r in pieces.orderBy("start").collect():
        documents[r["doc_id"]].append((r["start"], struct.unpack(f"<{r['length']}I", r["ids"])))
    assert Counter(sum((p for _, p in documents[i]), ()) for i in documents) == Counter(
        sum((ids for (k, ids), n in expected.items() for _ in range(n) if k == i), ()) for i in documents)
    lengths = [r["length"] for r in pieces.collect()]
    packed = packing.sequences(pieces).collect()
    assert Counter(capacity - len(r["ids"]) // 4 for r in packed) == sequences_by_hand(lengths, capacity)
    return pieces


def test_documents_are_packed_whole(spark):
    rows = [(1, None), (2, ""), (3, "one two  three\n\nfour"), (4, "don't é è à " * 700), (5, "x" * 5000), (6, "<|endoftext|> a"),
            (7, "   a\xa0 b\x85 c 　 d"), (8, " lead"), (9, "日本 語 \U0001f600 z"), (10, "\x1f a \x1c b"), (11, "a b c d e f g h i j k l")]
    pieces = check(spark, rows, capacity=50)
    assert pieces.where("doc_id = 5 AND piece > 0 AND length < 50").count() == 0
    check(spark, [(1, "the same text"), (1, "the same text"), (None, "the same text")])
    assert packing.packed_pieces(spark.createDataFrame([], "doc_id long, text string"), FILE).count() == 0


def test_packing_of_tables_with_repeated_and_odd_rows(spark, data_dir):
    pieces = jobs.packed_documents(spark, f"{data_dir}/odd").collect()
    documents = spark.read.parquet(f"{data_dir}/odd/documents.parquet").select("doc_id").collect()
    assert Counter(r["doc_id"] for r in pieces if r["piece"] == 0) == Counter(r["doc_id"] for r in documents)
    places = Counter((r["sequence_id"], r["offset"] + i) for r in pieces for i in range(r["length"]))
    filled = Counter(s for s, _ in places)
    assert max(places.values()) == 1 and all(i < filled[s] <= 1024 for s, i in places)


def test_packing_of_whole_tables(spark, small_dir):
    rows = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()
    check(spark, [tuple(r) for r in rows])
    tokenizer = tokenizers.Tokenizer.from_file(FILE)
    found = defaultdict(dict)
    for r in jobs.packed_documents(spark, small_dir).collect():
        found[r["doc_id"]][r["piece"]] = (r["start"], r["length"], r["ids_crc32"])
    for doc_id, text in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert [found[doc_id][i] for i in range(len(found[doc_id]))] == [
            (s, n, zlib.crc32(ids[s : s + n].tobytes())) for s, n, _ in (found[doc_id][i] for i in range(len(found[doc_id])))]
