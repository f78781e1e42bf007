"""Phrase mining against plain Python on made-up texts."""

import re
from collections import Counter

import numpy as np
import pytest

from shelfsort.llm import jobs, phrases


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def mined_by_hand(rows, least, top, longest=5):
    counts, words_of = {}, Counter()
    for text, lang in rows:
        held = counts.setdefault(lang or "und", Counter())
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lower(text)):
            words = re.findall("[^ \t]+", piece)
            words_of[lang or "und"] += len(words)
            for i in range(len(words)):
                held.update(tuple(words[i : i + k]) for k in range(1, longest + 1) if i + k <= len(words))
    found = {}
    for lang, held in counts.items():
        n, rows = words_of[lang], []
        for words, a in held.items():
            if len(words) < 2 or a < least:
                continue
            cuts = [(1000 * a * n // (held[words[:k]] * held[words[k:]]), k) for k in range(1, len(words))]
            score, k = min(cuts)
            inside = any(
                held[w] >= a and any(w[i : i + len(words)] == words for i in range(len(w) - len(words) + 1))
                for w in held if len(w) > len(words)
            )
            if not inside:
                rows.append((-score, -a, " ".join(words).encode(), held[words[:k]], held[words[k:]]))
        found[lang] = [(p.decode(), -a, l, r, n, -s) for s, a, p, l, r in sorted(rows)[:top]]
    return {k: v for k, v in found.items() if v}


def mined(spark, rows, **options):
    table = spark.createDataFrame([(i, t, l, "x") for i, (t, l) in enumerate(rows)], "doc_id long, text string, lang string, n string")
    found = {}
    for r in phrases.collocations(table, **options).orderBy("lang", "rank").collect():
        assert r["rank"] == len(found.setdefault(r["lang"], [])) + 1
        found[r["lang"]].append(tuple(r)[2:])
    return found


@pytest.mark.parametrize("least,top", [(3, 2000), (12, 25)])
def test_phrases_equal_a_plain_count(spark, least, top):
    rng = np.random.default_rng(least)
    words = ["New", "new", "york", "Zürich", "É", "of", "the", "a\xa0b", "x-1"]
    marks = [" ", " ", " ", "  ", "\t", ", ", ". ", "\n", "\r\n", " ? "]
    rows = [("".join(rng.choice(words, p=[0.2, *[0.1] * 8]) + rng.choice(marks) for _ in range(rng.integers(0, 90))), lang)
            for lang in ("en", "de", None) for _ in range(60)]
    rows += [(None, "en"), ("", "fr"), (" .. ", "fr"), ("one two three four five six " * 40, "en"), ("so on and so on " * 3000, "de")]
    expected = mined_by_hand(rows, least, top)
    assert set(expected) == {"en", "de", "und"}
    assert mined(spark, rows, least=least, top=top) == expected


def test_tables_without_phrases(spark):
    assert mined(spark, []) == {}
    assert mined(spark, [(None, None), ("", "en")]) == {}
    assert mined(spark, [("a b c", "en")]) == {}


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_phrases_of_whole_tables(spark, data_dir, tables):
    documents = spark.read.parquet(f"{data_dir}/{tables}/documents.parquet").select("text", "lang").collect()
    found = {}
    for r in jobs.frequent_phrases(spark, f"{data_dir}/{tables}").orderBy("lang", "rank").collect():
        found.setdefault(r["lang"], []).append(tuple(r)[2:])
    assert found == mined_by_hand([tuple(r) for r in documents], 100, 2000)
