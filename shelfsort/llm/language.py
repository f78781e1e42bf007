"""Language identification by cross-parsing against labelled text.

Each language's common words go into a suffix automaton. A text is parsed word by word into
the longest phrases that the automaton holds: text in the language needs few, other text
many. The language that needs the fewest phrases per character wins. Phrases don't span
words, so a word costs the same wherever it stands and each worker remembers what it cost.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shelfsort.llm.worker_memory import Remembered, kept
from shelfsort.session import ship_package

#: A language is learned from about this many of its labelled rows, drawn by a hash of the key.
ROWS_PER_LANGUAGE = 2_000
#: Its automaton holds this many of their most frequent words.
WORDS_PER_LANGUAGE = 5_000

UNKNOWN = "und"
RESULT = "lang_pred string, score double"

_LETTERS = re.compile(r"[^\W\d_]+")
#: Phrase counts of all languages are summed as one integer with so many bits for each.
_BITS = 40


class SuffixAutomaton:
    """All substrings of the added words; state 0 is the empty one."""

    def __init__(self, words: list[str]):
        self.next: list[dict[str, int]] = [{}]
        self._link, self._length = [-1], [0]
        for word in words:
            last = 0
            for letter in word:
                last = self._extend(last, letter)

    def _state(self, follow: dict[str, int], link: int, length: int) -> int:
        self.next.append(follow)
        self._link.append(link)
        self._length.append(length)
        return len(self.next) - 1

    def _split(self, state: int, letter: str) -> int:
        """The state for exactly the strings of ``state`` followed by ``letter``."""
        follow, link, length = self.next, self._link, self._length
        target = follow[state][letter]
        if length[target] == length[state] + 1:
            return target
        copy = self._state(dict(follow[target]), link[target], length[state] + 1)
        link[target] = copy
        while state >= 0 and follow[state].get(letter) == target:
            follow[state][letter] = copy
            state = link[state]
        return copy

    def _extend(self, last: int, letter: str) -> int:
        if letter in self.next[last]:
            return self._split(last, letter)
        new, state = self._state({}, 0, self._length[last] + 1), last
        while state >= 0 and letter not in self.next[state]:
            self.next[state][letter] = new
            state = self._link[state]
        if state >= 0:
            self._link[new] = self._split(state, letter)
        return new

    def phrases(self, word: str) -> int:
        """How many longest matches, one after another, make up the word."""
        follow, count, state = self.next, 1, 0
        for letter in word:
            after = follow[state].get(letter)
            if after is None:
                count += state > 0
                after = follow[0].get(letter, 0)
                count += after == 0
            state = after
        return count - (state == 0)


def _word_costs(model: LanguageModel) -> Remembered:
    """Each word's phrase counts in all languages, packed into one integer."""
    automata = [SuffixAutomaton([f" {w} " for w in words]) for _, words in model.words]
    return Remembered(lambda word: sum(a.phrases(f" {word} ") << (_BITS * i) for i, a in enumerate(automata)))


@dataclass(frozen=True)
class LanguageModel:
    """The words each language is known by; small enough to travel with a job's tasks."""

    words: tuple[tuple[str, tuple[str, ...]], ...]

    def predict(self, text: Column) -> Column:
        """Struct of ``lang_pred`` and ``score``.

        ``und`` with score 0 for text that is null or has no letter, and for all text if no
        language was learned. The score is how much fewer phrases the winner needs than the
        next language, from 0 (a tie, which the first name in order wins) to 1.
        """
        model = self

        @F.pandas_udf(RESULT)
        def predict_language(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            costs = kept(model, lambda: _word_costs(model))
            for texts in batches:
                yield pd.DataFrame([_judge(t, model, costs) for t in texts], columns=["lang_pred", "score"])

        return predict_language(text)


def _judge(text: str | None, model: LanguageModel, costs: Remembered) -> tuple[str, float]:
    words = _LETTERS.findall((text or "").lower())
    if not model.words or not any(c.isalpha() for word in words for c in word):
        return UNKNOWN, 0.0
    total = sum(map(costs.__getitem__, words))
    ranked = sorted((total >> (_BITS * i) & ((1 << _BITS) - 1), lang) for i, (lang, _) in enumerate(model.words))
    return ranked[0][1], 1 - ranked[0][0] / ranked[1][0] if len(ranked) > 1 else 1.0


def learn_languages(
    labelled: DataFrame,
    key: str = "doc_id",
    rows_per_language: int = ROWS_PER_LANGUAGE,
    words_per_language: int = WORDS_PER_LANGUAGE,
) -> LanguageModel:
    """Learn every value of ``lang`` from rows of (key, text, lang); nulls teach nothing.

    Rows are drawn evenly, by a hash of the key, so that all of a small language counts and
    a large one costs no more than the bound.
    """
    ship_package(labelled.sparkSession)
    rows = labelled.select(F.col(key).alias("key"), "text", "lang").where("lang IS NOT NULL AND text IS NOT NULL")
    share = {r["lang"]: rows_per_language / r["count"] for r in rows.groupBy("lang").count().collect()}
    if not share:
        return LanguageModel(())
    draw = F.pmod(F.xxhash64("key"), F.lit(1_000_000)) / 1e6
    wanted = F.create_map(*[F.lit(x) for pair in share.items() for x in pair])[F.col("lang")]
    words = (
        rows.where(draw < wanted)
        .select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"))).alias("word"))
        .groupBy("lang", "word").count()
    )
    order = Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    top = words.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= words_per_language)
    found: dict[str, list[str]] = {}
    for r in top.select("lang", "word").collect():
        found.setdefault(r["lang"], []).append(r["word"])
    return LanguageModel(tuple((lang, tuple(sorted(found[lang]))) for lang in sorted(found)))
