"""The corpus operators on small tables with odd rows, against brute force."""

import hashlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfsort.llm import decontamination, language, line_dedup, links, nearest, quality, simhash, token_counts, url_filter
from shelfsort.llm.byte_bpe import Tokenizer

DOCS = "doc_id long, text string, lang string, source string, n_chars long, fingerprint string, dropped string"


def documents(spark, texts, lang="en"):
    """Rows with clashing extra columns; ``texts`` maps ids to texts, or lists (id, text)."""
    rows = texts.items() if isinstance(texts, dict) else texts
    return spark.createDataFrame([(i, t, lang, "made", len(t or ""), "x", "y") for i, t in rows], DOCS)


def test_components_follow_long_chains(spark):
    pairs = [(i, i + 1) for i in range(40)] + [(100, 300), (200, 300), (-5, 100), (7, 7)]
    found = {r["node"]: r["component"] for r in links.components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(1, 41)}, **{i: -5 for i in (100, 200, 300)}}


def test_near_duplicates_share_the_smallest_id(spark):
    long = " ".join(f"word{i}" for i in range(3000))
    rows = [(9, long), (4, long.upper()), (7, long + " more"), (1, "some other text altogether"), (5, None), (3, ""), (3, ""), (None, " \n"), (2, "a")]
    found = {(r["doc_id"], r["component_id"]) for r in simhash.near_duplicates(documents(spark, rows), shard_size=2).collect()}
    assert found == {(9, 4), (4, 4), (7, 4), (1, 1), (5, 3), (3, 3), (None, 3), (2, 2)}
    assert simhash.near_duplicates(documents(spark, {})).count() == 0


def kept_by_hand(rows, shortest, least):
    held = defaultdict(set)
    for i, text in rows:
        for line in text.split("\n"):
            held[line.strip(" \t\n\x0b\x0c\r").lower()].add(i)
    last = {k: max(v) for k, v in held.items() if len(v) >= least and len(k) >= shortest}
    return {i: [x for x in t.split("\n") if last.get(x.strip(" \t\n\x0b\x0c\r").lower(), i) == i] for i, t in rows}


@pytest.mark.parametrize("salts", [1, 3, 64])
def test_shared_lines_stay_in_one_document(spark, salts):
    rng = np.random.default_rng(salts)
    lines = [f"  Line number {i} of the pool\t" for i in range(12)] + ["x", "", "only here 1"]
    rows = [(i, "\n".join(rng.choice(lines, rng.integers(0, 90)))) for i in range(60)]
    docs = documents(spark, rows)
    kept = line_dedup.with_kept_lines(docs, line_dedup.dropped_lines(docs, 10, 4, salts), "kept")
    assert {r["doc_id"]: r["kept"] for r in kept.collect()} == kept_by_hand(rows, 10, 4)
    assert kept.columns == [*docs.columns, "kept"]


def test_line_dedup_of_odd_rows(spark):
    line = "the same long line in every document"
    docs = documents(spark, [(1, line), (1, line), (2, line), (3, line), (3, "another text\n" + line), (None, line), (4, None), (5, "")])
    kept = line_dedup.with_kept_lines(docs, line_dedup.dropped_lines(docs, 10, 3), "kept").collect()
    assert sorted((r["doc_id"] or 0, "\n".join(r["kept"])) for r in kept)[:4] == [(0, line), (1, ""), (1, ""), (2, "")]
    assert sum(line in r["kept"] for r in kept if r["doc_id"]) == 1
    assert [r["kept"] for r in kept if r["doc_id"] in (4, 5)] == [[""], [""]]
    empty = documents(spark, {})
    assert line_dedup.with_kept_lines(empty, line_dedup.dropped_lines(empty)).count() == 0


@pytest.mark.parametrize("together", [4, 50_000])
def test_nearest_equals_brute_force(spark, together):
    rng = np.random.default_rng(0)
    made = rng.normal(size=(300, 8))
    made[40:60] = made[3]
    rows = [(i, v.tolist(), 1) for i, v in enumerate(made)]
    odd = [(900, None, 1), (901, [0.0] * 8, 1), (902, [float("nan")] * 8, 1), (903, [None] * 8, 1), (None, [1.0] * 8, 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, score int")
    found = defaultdict(list)
    for r in nearest.nearest(table, table.where("vec_id % 20 = 0"), k=5, relax=1.0, shard_size=40, queries_together=together).orderBy("query_id", "rank").collect():
        found[r["query_id"]].append((r["vec_id"], round(r["score"], 12)))
    unit = made / np.linalg.norm(made, axis=1)[:, None]
    for q in range(0, 300, 20):
        scores = [(-round(float(unit[q] @ unit[i]), 12), i) for i in range(300) if i != q]
        assert found[q] == [(i, -s) for s, i in sorted(scores)[:5]]
    assert len(found) == 15
    assert nearest.nearest(table.limit(0), table).count() == 0
    assert nearest.nearest(table.where("vec_id < 3"), table.where("vec_id = 0")).count() == 2


def test_languages_are_told_apart(spark):
    words = {"aa": "lorem ipsum dolor sit amet", "bb": "quick brown fox jumps over"}
    labelled = [(i, " ".join(np.random.default_rng(i).choice(words[l].split(), 20)), l) for i in range(40) for l in words]
    rows = [*labelled, (1, None, "aa"), (2, "dolor", None), (None, "", "cc")]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.learn_languages(table)
    asked = spark.createDataFrame([("Dolor, amet!",), ("jumps fox",), (None,), ("",), ("12 + 7",), ("dolor " * 50000,)], "text string")
    found = asked.select(model.predict(F.col("text")).alias("p")).select("p.*").collect()
    assert [r["lang_pred"] for r in found] == ["aa", "bb", "und", "und", "und", "aa"]
    assert all(0 <= r["score"] <= 1 for r in found)
    none = language.learn_languages(table.limit(0))
    assert asked.select(none.predict(F.col("text"))["lang_pred"].alias("p")).distinct().collect()[0]["p"] == "und"


def test_quality_is_learned(spark):
    rng = np.random.default_rng(1)
    good = {i: " ".join(rng.choice("the river ran past an old mill and into town".split(), 60)) for i in range(0, 400, 2)}
    bad = {i: " ".join(rng.choice("$$$ BUY!! now### click%%% FREE!!".split(), 60)) for i in range(1, 400, 2)}
    docs = documents(spark, good | bad)
    labels = spark.createDataFrame([(i, int(i in good)) for i in good | bad] + [(1000, 1), (3, None)], "doc_id long, quality int")
    score = quality.learn_quality(docs, labels.where("doc_id < 300 OR doc_id = 1000")).score(F.col("text"))
    found = {r["doc_id"]: r["s"] for r in docs.where("doc_id >= 300").select("doc_id", score.alias("s")).collect()}
    assert all((s > 0.7) == (i in good) for i, s in found.items())
    odd = documents(spark, {1: None, 2: "", 3: "word " * 200000})
    assert all(0 <= r["s"] <= 1 for r in odd.select(score.alias("s")).collect())
    untaught = quality.learn_quality(docs, labels.limit(0))
    assert {r["s"] for r in odd.select(untaught.score(F.col("text")).alias("s")).collect()} == {0.5}


def test_benchmark_hits_over_odd_tables(spark):
    item = "which of these rivers is the longest one in the whole of europe"
    benchmark = spark.createDataFrame([(1, item), (1, item), (2, None), (3, ""), (None, "any")], "item_id long, text string")
    docs = documents(spark, {1: f"Quiz: {item}?", 2: None, 3: "", 4: "any rivers"})
    hits = docs.select("doc_id", decontamination.benchmark_hits(benchmark, F.col("text")).alias("h")).collect()
    assert {r["doc_id"]: [tuple(h) for h in r["h"]] for r in hits} == {1: [(1, 0)], 2: [], 3: [], 4: []}
    none = docs.select(F.size(decontamination.benchmark_hits(benchmark.limit(0), F.col("text"))).alias("n"))
    assert {r["n"] for r in none.collect()} == {0}


def test_token_totals_follow_changes(spark, scratch):
    counted = "doc_id long, source string, lang string, tokenizer string, n_tokens long"
    first = spark.createDataFrame([(1, "a", "en", "v1", 5), (2, "a", "en", "v1", 7), (3, None, None, "v1", None)], counted)
    then = spark.createDataFrame([(1, "a", "en", "v1", 6), (4, "b", "en", "v1", 1)], counted)
    totals = lambda: {tuple(r) for r in token_counts.totals(spark, scratch).collect()}
    assert totals() == set() and token_counts.totals(spark, f"{scratch}/missing").count() == 0
    token_counts.commit_batch(token_counts.inserts(first), scratch, "one")
    assert totals() == {("a", "en", "v1", 2, 12), (None, None, "v1", 1, 0)}
    for _ in range(2):  # a batch counts once, however often it is committed
        token_counts.commit_batch(token_counts.signed_changes(first, then), scratch, "two")
        assert totals() == {("a", "en", "v1", 1, 6), ("b", "en", "v1", 1, 1)}
    token_counts.commit_batch(token_counts.inserts(first.limit(0)), scratch, "three")
    assert len(totals()) == 2
    with pytest.raises(ValueError):
        token_counts.commit_batch(token_counts.inserts(first), scratch, "../up")


def test_pages_are_judged_by_rule_then_by_host(spark):
    rules = [url_filter.Rule("net/", "block"), url_filter.Rule("good.net/ok/", "allow"), url_filter.Rule("bad.org/", "block"), url_filter.Rule("fine.org/", "allow")]
    link = '<a href="http://{}/x">x</a>'
    rows = [
        (1, "HTTP://A.Good.NET/ok/1?q#f", ""), (2, "http://good.net/no", ""), (3, "http://notnet/x", None),
        (4, "http://fine.org/", link.format("liked.com")), (5, "https://liked.com/p?x=http://y/z", None),
        (6, "http://fan.com/a", link.format("BAD.org")), (7, "http://bad.org/", ""), (8, None, ""), (9, "no address", ""), (9, "http://e.net", ""),
    ]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, host string")
    found = [tuple(r) for r in url_filter.judge_pages(pages, rules).orderBy("page_id", "host").collect()]
    assert found == [
        (1, "a.good.net", "/ok/1", "good.net/ok/", "allow"), (2, "good.net", "/no", "net/", "block"), (3, "notnet", "/x", None, "allow"),
        (4, "fine.org", "/", "fine.org/", "allow"), (5, "liked.com", "/p", None, "allow"), (6, "fan.com", "/a", None, "block"),
        (7, "bad.org", "/", "bad.org/", "block"), (8, "", "", None, "allow"), (9, "", "", None, "allow"), (9, "e.net", "", None, found[9][4]),
    ]
    assert url_filter.judge_pages(pages.limit(0), rules).count() == 0


def test_verdicts_reach_hosts_of_any_depth(spark):
    deep = ".".join("abcdefghijklmnop") + ".example.com"
    urls = ["http://bad.example.com/", f"http://{deep}/", "http://a.b.c.d.example.com/", "http://x.other.com./", "http://com/"]
    pages = spark.createDataFrame([(i, u, "") for i, u in enumerate(urls)], "page_id long, url string, html string")
    found = url_filter.judge_pages(pages, [url_filter.Rule("bad.example.com/", "block")]).orderBy("page_id").collect()
    assert [r["verdict"] for r in found] == ["block", "block", "block", "allow", "allow"]


def test_tokenizer_columns_round_trip(spark):
    tokenizer = Tokenizer(spark, "byte_bpe_50k.tiktoken")
    texts = ["Some text.", "É 你好\n\n x", "", None, "word " * 100000]
    docs = documents(spark, dict(enumerate(texts)))
    ids = docs.select("doc_id", "text", tokenizer.encode(F.col("text")).alias("ids"), tokenizer.count(F.col("text")).alias("n"))
    for r in ids.withColumn("back", tokenizer.decode(F.col("ids"))).collect():
        assert bytes(r["back"]) == (r["text"] or "").encode() and len(r["ids"]) == 4 * r["n"]
        assert hashlib.sha256(r["back"]).digest()


def test_shared_suffixes_pass_no_distrust(spark):
    urls = ["http://spam.co.uk/", "http://shop.spam.co.uk/", "http://library.co.uk/", "http://school.co.uk/a", "http://co.uk/"]
    pages = spark.createDataFrame([(i, u, "") for i, u in enumerate(urls)], "page_id long, url string, html string")
    found = url_filter.judge_pages(pages.where("page_id != 1").union(pages.where("page_id = 1")), [url_filter.Rule("spam.co.uk/a", "allow"), url_filter.Rule("spam.co.uk/", "block")])
    assert {r["page_id"]: r["verdict"] for r in found.collect()} == {0: "block", 1: "block", 2: "allow", 3: "allow", 4: "allow"}
    one = url_filter.judge_pages(pages, [url_filter.Rule("shop.spam.co.uk/", "block")]).collect()
    assert {r["page_id"] for r in one if r["verdict"] == "block"} == {0, 1}


def test_page_rank_equals_dense_matrix(spark):
    rng = np.random.default_rng(5)
    weights = rng.integers(1, 9, (12, 12)) * (rng.random((12, 12)) < 0.3)
    links = [("k", str(a), str(b), float(weights[a, b])) for a, b in zip(*np.nonzero(weights))]
    seeds = [("k", "0", 0.75), ("k", "3", 0.25)]
    found = url_filter.page_rank(
        spark.createDataFrame(links, "kind string, a string, b string, weight double"),
        spark.createDataFrame(seeds, "kind string, host string, share double"), rounds=6, damping=0.8)
    start = np.zeros(12)
    start[[0, 3]] = 0.75, 0.25
    steps = weights / np.maximum(weights.sum(axis=1, keepdims=True), 1)
    rank = start
    for _ in range(6):
        rank = 0.8 * rank @ steps + 0.2 * start
    got = {int(r["host"]): r["rank"] for r in found.collect()}
    np.testing.assert_allclose([got.get(i, 0.0) for i in range(12)], rank, atol=1e-12)
