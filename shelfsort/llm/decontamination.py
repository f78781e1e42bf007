"""Find benchmark items quoted in documents, with up to a share of their characters changed.

Each item may differ by a budget of edits. It is cut into one piece more than that, so that
one piece at least must stand in the text unchanged. An Aho-Corasick automaton finds all
pieces in one pass over a text; where one is found, Myers' bit-parallel edit distance
compares more and more of the item with the text around: first the piece and its neighbour,
at last the whole item. Short pieces are common, but few places pass the first comparison.
Case and white space don't count.
"""

from __future__ import annotations

import hashlib
import math
import pickle
from collections.abc import Iterator
from functools import lru_cache, reduce

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfsort.llm.worker_memory import kept
from shelfsort.session import ship_package

#: Edits allowed, as a share of an item's length.
EDIT_SHARE = 0.1
#: Items are looked for in blocks of about so many characters; each block is one pass over the texts.
BLOCK_CHARS = 20_000_000

HITS = "array<struct<item_id:long,edits:int>>"


def normalize(text: str | None) -> str:
    return " ".join((text or "").lower().split())


def edit_budget(length: int, share: float = EDIT_SHARE) -> int:
    return max(0, min(int(length * share), length - 1))


@lru_cache(maxsize=4096)
def pieces(length: int, budget: int) -> list[list[tuple[int, int, int]]]:
    """For each of ``budget + 1`` pieces of an item, the parts of the item that it lies in, smallest first.

    A part is (start, stop, edits). The first is the piece itself, without edits, the last the
    whole item. Each part of n pieces may have n - 1 edits and consists of two smaller ones,
    so if it is within its edits, one of the two is as well.
    """
    cuts = [length * i // (budget + 1) for i in range(budget + 2)]
    found = []
    for piece in range(budget + 1):
        low, high = 0, budget + 1
        parts = [(0, length, budget)]
        while high - low > 1:
            middle = (low + high) // 2
            low, high = (low, middle) if piece < middle else (middle, high)
            parts.append((cuts[low], cuts[high], high - low - 1))
        found.append(parts[::-1])
    return found


def letter_masks(item: str) -> dict[str, int]:
    """For each character, the bits of its positions."""
    masks: dict[str, int] = {}
    for i, letter in enumerate(item):
        masks[letter] = masks.get(letter, 0) | 1 << i
    return masks


def least_edits(masks: dict[str, int], length: int, window: str) -> int:
    """Fewest edits that turn the item into some part of the window (Myers 1999)."""
    ones = (1 << length) - 1
    last = 1 << (length - 1)
    plus, minus, edits = ones, 0, length
    least = length
    for letter in window:
        same = masks.get(letter, 0)
        across = (((same & plus) + plus) ^ plus) | same | minus
        up, down = minus | ~(across | plus) & ones, plus & across
        if up & last:
            edits += 1
        elif down & last:
            edits -= 1
            if edits < least:
                least = edits
        up, down = up << 1 & ones, down << 1 & ones
        straight = same | minus
        plus, minus = down | ~(straight | up) & ones, up & straight
    return least


@lru_cache(maxsize=20_000)
def _part_masks(part: str) -> dict[str, int]:
    return letter_masks(part)


def _is_near(part: str, edits: int, text: str, start: int) -> bool:
    """Whether the text has the part within so many edits, at most so many characters from ``start``."""
    window = text[max(start - edits, 0) : max(start + len(part) + edits, 0)]
    return least_edits(_part_masks(part), len(part), window) <= edits


class Matcher:
    """Finds a block of items in texts."""

    def __init__(self, items: list[tuple[int, str]], share: float = EDIT_SHARE):
        self.items = []
        places: dict[str, list[tuple[int, int]]] = {}
        for item_id, text in items:
            item = normalize(text)
            if item:
                budget = edit_budget(len(item), share)
                for i, ((start, stop, _), *_) in enumerate(pieces(len(item), budget)):
                    places.setdefault(item[start:stop], []).append((len(self.items), i))
                self.items.append((item_id, item, budget, letter_masks(item)))
        self.automaton = ahocorasick.Automaton()
        for piece, where in places.items():
            self.automaton.add_word(piece, (len(piece), where))
        self.automaton.make_automaton()

    def find(self, text: str | None) -> list[tuple[int, int]]:
        """Each item in the text, by its id, with the fewest edits found."""
        text = normalize(text)
        best: dict[int, int] = {}
        tried: set[tuple[int, int]] = set()
        if not self.items or not text:
            return []
        for stop, (length, where) in self.automaton.iter(text):
            for k, i in where:
                item_id, item, budget, masks = self.items[k]
                parts = pieces(len(item), budget)[i]
                start = stop + 1 - length - parts[0][0]
                if best.get(item_id) == 0 or (k, start) in tried:
                    continue
                if start >= 0 and text.startswith(item, start):
                    best[item_id] = 0
                elif budget and all(_is_near(item[a:b], edits, text, start + a) for a, b, edits in parts[1:-1]):
                    tried.add((k, start))
                    edits = least_edits(masks, len(item), text[max(start - budget, 0) : start + len(item) + budget])
                    if edits <= min(budget, best.get(item_id, budget)):
                        best[item_id] = edits
        return sorted(best.items())


def _matcher(digest: str, data) -> Matcher:
    return kept(("matcher", digest), lambda: Matcher(*pickle.loads(data.value)))


def benchmark_hits(benchmark: DataFrame, text: Column, share: float = EDIT_SHARE) -> Column:
    """Column of HITS: the items of (item_id, text) that the text quotes, and the edits in each.

    Items without text are in no document, and a null or empty text quotes none. A repeated
    id reports its nearest text.
    """
    spark = benchmark.sparkSession
    ship_package(spark)
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").where("item_id IS NOT NULL AND text IS NOT NULL")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = math.ceil(chars / BLOCK_CHARS)
    found = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        data = pickle.dumps((sorted((r["item_id"], r["text"]) for r in rows), share))
        found.append(_hits_of_block(hashlib.sha256(data).hexdigest(), spark.sparkContext.broadcast(data))(text))
    return reduce(lambda a, b: F.concat(a, b), found, F.array().cast(HITS))


def _hits_of_block(digest: str, data):
    @F.pandas_udf(HITS)
    def find_items(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        matcher = _matcher(digest, data)
        for texts in batches:
            yield pd.Series([[{"item_id": i, "edits": e} for i, e in matcher.find(t)] for t in texts], dtype=object)

    return find_items
