"""The corpus pipeline and the jobs over whole tables."""

import os
from itertools import product
from zlib import crc32

import pytest

import corpus_pipeline
from shelfsort.llm import jobs

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, fingerprint int"


def test_each_stage_drops_what_it_should(spark, scratch):
    prose = [" ".join(f"w{i}x{j}" for j in range(60)) for i in range(12)]
    item = "in which year did the first of the long ships arrive at the northern harbour"
    shared = "This line is the same in a great many of the documents here."
    texts = {i: f"{prose[i]}\n{shared}" for i in range(6)}
    texts |= {6: prose[6], 7: prose[6], 8: f"{prose[8]} {item} {prose[9]}", 9: None, 10: "", 11: "1 2 3", 12: shared}
    rows = [(i, t, "en", None, len(t or ""), 1) for i, t in texts.items()] + [(None, prose[10], None, "s", 1, 1)]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    out = corpus_pipeline.run(spark, scratch).collect()
    assert sorted(r["doc_id"] for r in out if r["doc_id"] is not None) == [0, 1, 2, 3, 4, 5, 6, 12]
    assert sum(r["doc_id"] is None for r in out) == 1
    assert all(len(r["ids"]) == 4 * r["n_tokens"] > 0 for r in out)


def test_unlabelled_texts_stay_and_get_a_language_if_one_is_known(spark, scratch):
    texts = [(1, "the cat and the dog", "en"), (2, "der Hund und die Katze", "de"), (3, "the dog and", None), (4, "1 2", None), (5, None, "en")]

    def languages(rows):
        docs = spark.createDataFrame([(i, t, lang, "s", 1, 1) for i, t, lang in rows], COLUMNS)
        return {r["doc_id"]: r["lang"] for r in corpus_pipeline.keep_known_languages(spark, docs, scratch).collect()}

    assert languages(texts) == {1: "en", 2: "de", 3: "en"}
    assert languages([(i, t, None) for i, t, _ in texts]) == {1: None, 2: None, 3: None}
    assert languages([*texts[2:4], (6, "...", "en")]) == {3: None}


def test_language_is_that_of_the_text(spark, scratch):
    # Invented words, so many that the few of a text with a wrong language don't count among them.
    german = " ".join("".join(letters) for letters in product("bfgjklmpq", repeat=4))
    texts = [(1, "the cat and the dog", "en"), (2, f"{german} {german}", "de"), (3, "the dog and the cat", "de"), (4, "\u732b", None)]
    docs = spark.createDataFrame([(i, t, lang, "s", 1, 1) for i, t, lang in texts], COLUMNS)
    found = {r["doc_id"]: r["lang"] for r in corpus_pipeline.keep_known_languages(spark, docs, scratch).collect()}
    assert found == {1: "en", 2: "de", 3: "en"}


def test_one_row_of_each_group_of_copies_stays(spark, scratch):
    a, b, c = (" ".join(f"{name}{j}" for j in range(60)) for name in "abc")
    rows = [(1, a), (1, a), (2, a), (None, a), (None, b), (None, b), (None, b), (4, c), (None, c), (3, c), (3, c)]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t), 1) for i, t in rows], COLUMNS)
    out = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, scratch)
    assert out.columns == docs.columns
    assert sorted((r["text"], r["doc_id"]) for r in out.collect()) == [(a, 1), (b, None), (c, 3)]


def test_stages_keep_the_columns_and_take_no_rows(spark, small_dir):
    docs = spark.createDataFrame([], COLUMNS)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, small_dir)
        assert out.columns == docs.columns and out.count() == 0, name


@pytest.mark.parametrize("table_dir", ["sf0.01", "odd"])
def test_jobs_cover_every_row(spark, small_dir, table_dir):
    tables = os.path.join(os.path.dirname(small_dir), table_dir)
    count = lambda name: spark.read.parquet(f"{tables}/{name}.parquet").count()
    n = count("documents")
    for job in (jobs.near_duplicates, jobs.encoded_documents, jobs.deduplicated_lines, jobs.personal_data_spans):
        assert job(spark, tables).count() == n, job.__name__
    assert jobs.page_verdicts(spark, tables).count() == count("pages")
    assert jobs.counted_documents(spark, tables).count() == n


def test_models_are_right_on_held_out_documents(spark, medium_dir):
    known = {r["doc_id"]: r["lang"] for r in spark.read.parquet(f"{medium_dir}/documents.parquet").collect()}
    found = [r for r in jobs.document_languages(spark, medium_dir).collect() if r["held_out"]]
    assert all(crc32(str(r["doc_id"]).encode()) % 3 == 1 for r in found)
    assert sum(r["lang_pred"] == known[r["doc_id"]] for r in found) > 0.97 * len(found)
    labels = {r["doc_id"]: r["quality"] for r in spark.read.parquet(f"{medium_dir}/labels.parquet").collect()}
    found = [r for r in jobs.document_quality(spark, medium_dir).collect() if r["held_out"] and r["doc_id"] in labels]
    assert sum(r["predicted"] == labels[r["doc_id"]] for r in found) > 0.9 * len(found)
