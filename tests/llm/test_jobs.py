"""What the corpus jobs return over whole tables, against plain Python."""

import base64
import hashlib
import os
import re
import struct

import numpy as np
import pyarrow.parquet as pq
import pytest
import tiktoken
import xxhash

from shelfsort.llm import jobs, simhash

BLANK = " \t\n\x0b\x0c\r"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(params=["sf0.001", "odd"])
def tables(request, data_dir):
    return os.path.join(data_dir, request.param)


def read(tables, name, *columns):
    table = pq.read_table(f"{tables}/{name}.parquet", columns=[*columns])
    return [*zip(*(table[c].to_pylist() for c in columns))]


def sha256(data):
    return hashlib.sha256(data).hexdigest()


def fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = np.array([xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles], "uint64")
    bits = [2 * int((hashes >> np.uint64(i) & np.uint64(1)).sum()) > len(hashes) for i in range(64)]
    return sum(1 << i for i, bit in enumerate(bits) if bit)


def test_near_duplicates(spark, tables):
    ids, texts = zip(*sorted(read(tables, "documents", "doc_id", "text")))
    prints = np.array([fingerprint(t) for t in texts], "uint64")
    near = np.bitwise_count(prints[:, None] ^ prints) <= 2
    least = np.arange(len(ids))
    for _ in ids:  # ids are sorted, so the smallest place is the smallest id
        further = np.where(near, least, len(ids)).min(axis=1)
        if (further == least).all():
            break
        least = further
    found = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in jobs.near_duplicates(spark, tables).collect()}
    assert found == {i: (f"{p:016x}", ids[c]) for i, p, c in zip(ids, prints, least)}
    sharded = simhash.near_duplicates(spark.read.parquet(f"{tables}/documents.parquet"), shard_size=40)
    assert {r["doc_id"]: r["component_id"] for r in sharded.collect()} == {i: ids[c] for i, c in zip(ids, least)}


def test_encoded_documents(spark, tables):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], jobs.RANKS), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    tokenizer = tiktoken.Encoding("plain", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    expected = {}
    for i, text in read(tables, "documents", "doc_id", "text"):
        ids = tokenizer.encode_ordinary(text or "")
        expected[i] = (len(ids), sha256(struct.pack(f"<{len(ids)}I", *ids)), sha256((text or "").encode()))
    assert {r[0]: tuple(r)[1:4] for r in jobs.encoded_documents(spark, tables).collect()} == expected


def test_nearest_vectors(spark, tables):
    usable = {i: np.array(v, "float64") for i, v in read(tables, "embeddings", "vec_id", "embedding") if v and None not in v}
    usable = {i: v for i, v in sorted(usable.items()) if np.isfinite(v).all() and v.any()}
    ids, matrix = np.array([*usable]), np.stack([*usable.values()])
    found = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in jobs.nearest_vectors(spark, tables).collect()}
    asked = ids[ids % 50 == 0]
    assert len(found) == 5 * len(asked)
    for query in asked:
        own = usable[query]
        scores = (matrix * own).sum(axis=1) / (np.linalg.norm(matrix, axis=1) * np.linalg.norm(own))
        scores[ids == query] = -np.inf
        best = np.lexsort((ids, -np.round(scores, 12)))[:5]
        assert [found[query, k + 1][0] for k in range(5)] == ids[best].tolist()
        np.testing.assert_allclose([found[query, k + 1][1] for k in range(5)], scores[best], atol=1e-12)


def test_page_rules(spark, tables):
    expected = {}
    for i, url in read(tables, "pages", "page_id", "url"):
        rest = (url or "").partition("://")[2]
        host = re.match(r"[^/?#]*", rest)[0]
        path = re.match(r"[^?#]*", rest[len(host) :])[0]
        host = host.translate(LOWER)
        fitting = []
        for rule in ("net/", "example.net/en/", "example.com/de/", "org/fr/"):
            domain, slash, start = rule.partition("/")
            if f".{host}".endswith(f".{domain}") and path.startswith(slash + start):
                fitting.append(rule)
        expected[i] = (host, path, max(fitting, key=len, default=None))
    found = jobs.page_verdicts(spark, tables).collect()
    assert {r["page_id"]: (r["host"], r["path"], r["rule"]) for r in found} == expected
    verdicts = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
    assert all(r["verdict"] == verdicts.get(r["rule"], r["verdict"]) and r["verdict"] in ("allow", "block") for r in found)


def test_deduplicated_lines(spark, tables):
    documents = {i: (text or "").split("\n") for i, text in read(tables, "documents", "doc_id", "text")}
    held = {}
    for i, lines in documents.items():
        for line in lines:
            held.setdefault(line.strip(BLANK).translate(LOWER), set()).add(i)
    last = {key: max(ids) for key, ids in held.items() if len(key) >= 40 and len(ids) >= 5}
    expected = {}
    for i, lines in documents.items():
        kept = [line for line in lines if last.get(line.strip(BLANK).translate(LOWER), i) == i]
        expected[i] = (len(lines), len(lines) - len(kept), sha256("\n".join(kept).encode()))
    assert {r[0]: tuple(r)[1:4] for r in jobs.deduplicated_lines(spark, tables).collect()} == expected


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def plain_spans(text):
    def digits(found):
        return re.sub("[^0-9]", "", found)

    kinds = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda found: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda found: all(int(p) <= 255 for p in found.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda found: 14 <= len(digits(found)) <= 19 and luhn(digits(found))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda found: 10 <= len(digits(found)) <= 15),
    ]
    spans = [(m.start(), place, m.end()) for place, (_, pattern, fits) in enumerate(kinds)
             for m in re.finditer(pattern, text) if fits(m[0])]
    return [(kinds[place][0], start, stop) for start, place, stop in sorted(spans)]


def test_personal_data(spark, tables):
    expected = {}
    for i, text in read(tables, "documents", "doc_id", "text"):
        spans = plain_spans(text or "")
        counts = [sum(kind == k for k, _, _ in spans) for kind in ("email", "ip", "card", "phone")]
        expected[i] = (*counts, sha256(",".join(f"{k}:{a}:{b}" for k, a, b in spans).encode()))
    assert {r[0]: tuple(r)[1:6] for r in jobs.personal_data_spans(spark, tables).collect()} == expected
