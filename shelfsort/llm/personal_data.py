"""Find e-mail addresses, IP addresses, card and phone numbers, plain or disguised.

Plain ones are found in the text as it is. For disguised ones, a transducer rewrites the
text: look-alike letters and digits become ASCII, spelled digits become digits, and
bracketed or spelled "at" and "dot" become @ and full stop. It keeps, for each character
that it writes, where in the source that character came from, so that what is found in
the rewritten text maps back to a span of the source.

A null text has no spans.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from itertools import accumulate

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from shelfsort.llm.top_domains import TOP_DOMAINS
from shelfsort.session import ship_package

KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<kind:string,start:int,stop:int,disguised:boolean>>"

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# A match can't start inside a run of digits if it doesn't start with the run.
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")

#: Letters of other scripts that look like Latin ones.
LOOK_ALIKES = dict(zip("аеорсухіјѕԁһԛԝАВЕКМНОРСТХІЈЅαονιΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "aeopcyxijsdhqwABEKMHOPCTXIJSaoviABEZHIKMNOPTYX"))
DIGIT_NAMES = {name: str(i) for i, name in enumerate("zero one two three four five six seven eight nine".split())} | {"oh": "0"}

_NAMES = "|".join(DIGIT_NAMES)
#: At least this many digit names in a row are a number; fewer are prose.
_SPELLED = re.compile(rf"(?i)\b(?:{_NAMES})(?:[\x20-]+(?:{_NAMES})){{3,}}\b")
_NAME = re.compile(rf"(?i){_NAMES}")
_PLUS = re.compile(r"(?i)\bplus\s+(?=\+?[0-9])")
# Runs of blanks are taken whole or not at all, so that long ones are read once.
_BRACKETED = re.compile(r"(?i)(?<!\s)\s*+[\[({<]\s*+(at|dot|@|\.)\s*+[\])}>]\s*+")
#: Spoken addresses are only taken for such with a top-level domain at the end.
_TOP = "|".join(TOP_DOMAINS)
#: Many of those are words too: "look at the dot in the middle" has no address, "jo at the dot com" has one.
_PROSE = r"(?:the|a|this|that|each|every)\s++dot\s++(?!(?:com|org|net|edu|gov|info|biz|io|co)\b)"
_SPOKEN_AT = re.compile(r"(?i)(?<!\s)\s++at\s++|@")
_SPOKEN_DOMAIN = re.compile(rf"(?i)(?!{_PROSE})[a-z0-9-]++(?:(?:\s++dot\s++|\.)[a-z0-9-]++)*\s++dot\s++(?:{_TOP})\b")
_SPOKEN_LOCAL = re.compile(r"(?i)[a-z0-9_%+-]")
_BOUNDARY = re.compile(r"\b")
_SPOKEN_PART = re.compile(r"(?i)(?<!\s)\s++(at|dot)\s++")
_FOREIGN = re.compile(r"[^\x00-\u024f]")

Span = tuple[int, int]


def emails(text: str) -> list[Span]:
    """From each @, back over what may stand before it: linear in texts without blanks too."""
    found, last, at = [], 0, text.find("@")
    while at >= 0:
        start, after = at, None
        while start > last and _LOCAL.match(text[start - 1]):
            start -= 1
        if start < at:
            after = _DOMAIN.match(text, at + 1)
        if after:
            found.append((start, after.end()))
            last = after.end()
        at = text.find("@", max(at + 1, last))
    return found


def _without_blanks(text: str, stop: int, first: int) -> int:
    while stop > first and text[stop - 1].isspace():
        stop -= 1
    return stop


def _before(text: str, stop: int, first: int) -> int:
    """Where the spoken name that ends at ``stop`` starts, not before ``first``: labels joined by full stops or " dot "."""
    start = at = stop
    while True:
        while at > first and _SPOKEN_LOCAL.match(text[at - 1]):
            at -= 1
        if at == start:
            break
        start = at
        if at > first and text[at - 1] == ".":
            at -= 1
        else:
            word = _without_blanks(text, at, first)
            if word == at or word - 4 < first or text[word - 3 : word].lower() != "dot" or not text[word - 4].isspace():
                break
            at = _without_blanks(text, word - 3, first)
        if at == first:
            break
    while start < stop and not _BOUNDARY.match(text, start):
        start += 1
    return start


def spoken_addresses(text: str) -> list[Span]:
    """Addresses with a spoken dot before the top-level domain, looked for from each at outwards."""
    found, last = [], 0
    for m in _SPOKEN_AT.finditer(text):
        domain = _SPOKEN_DOMAIN.match(text, m.end()) if m.start() >= last else None
        start = _before(text, m.start(), last) if domain else m.start()
        if start < m.start():
            last = domain.end()
            found.append((start, last))
    return found


def _digits(text: str) -> list[int]:
    return [int(c) for c in text if "0" <= c <= "9"]


def passes_luhn(digits: list[int]) -> bool:
    doubled = [d * 2 - 9 * (d > 4) for d in digits[-2::-2]]
    return (sum(digits[-1::-2]) + sum(doubled)) % 10 == 0


def _is_ip(text: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in text.split("."))


def _is_card(text: str) -> bool:
    digits = _digits(text)
    return 14 <= len(digits) <= 19 and passes_luhn(digits)


def _is_phone(text: str) -> bool:
    return 10 <= len(_digits(text)) <= 15


def _matches(pattern: re.Pattern, holds: Callable[[str], bool], text: str) -> list[Span]:
    return [m.span() for m in pattern.finditer(text) if holds(m.group())]


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and stop of what stands undisguised, by start, then kind as in KINDS."""
    found = {"email": emails(text)}
    if _DIGIT.search(text):
        found["ip"] = _matches(_IP, _is_ip, text)
        found["card"] = _matches(_CARD, _is_card, text)
        found["phone"] = _matches(_PHONE, _is_phone, text) if "+" in text else []
    spans = [(kind, *span) for kind, all_of_kind in found.items() for span in all_of_kind]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


class _Rewritten:
    """A text under rewriting, with the source span of each of its characters."""

    def __init__(self, text: str):
        self.text = text
        self.starts = range(len(text))
        self.stops = range(1, len(text) + 1)

    def sub(self, pattern: re.Pattern, replace: Callable[[re.Match], str]) -> None:
        """Replace matches; each character written stands for the whole match."""
        out, starts, stops, last = [], [], [], 0
        for m in pattern.finditer(self.text):
            new = replace(m)
            if new == m.group():
                continue
            out += [self.text[last : m.start()], new]
            starts += [*self.starts[last : m.start()], *[self.starts[m.start()]] * len(new)]
            stops += [*self.stops[last : m.start()], *[self.stops[m.end() - 1]] * len(new)]
            last = m.end()
        if last:
            self.text = "".join(out) + self.text[last:]
            self.starts = starts + [*self.starts[last:]]
            self.stops = stops + [*self.stops[last:]]


def _plain_letter(m: re.Match) -> str:
    letter = m.group()
    if letter in LOOK_ALIKES:
        return LOOK_ALIKES[letter]
    if (digit := unicodedata.digit(letter, None)) is not None:
        return str(digit)
    plain = unicodedata.normalize("NFKC", letter)
    return plain if plain.isascii() and plain.isprintable() else letter


def may_be_disguised(text: str) -> bool:
    """A quick test that every text passes which ``rewrite`` would change."""
    if not text.isascii() and _FOREIGN.search(text):
        return True
    lower = text.lower()
    if "dot" in lower or any(c in lower for c in "[({<") and _BRACKETED.search(lower):
        return True
    return sum(lower.count(f"{name} ") + lower.count(f"{name}-") for name in DIGIT_NAMES) >= 3 or "plus" in lower


def rewrite(text: str) -> _Rewritten:
    """The text without disguises."""
    new = _Rewritten(text)
    new.sub(_FOREIGN, _plain_letter)
    new.sub(_SPELLED, lambda m: re.sub(r"[\x20-]+", "", _NAME.sub(lambda n: DIGIT_NAMES[n.group().lower()], m.group())))
    new.sub(_PLUS, lambda m: "+")
    new.sub(_BRACKETED, lambda m: {"at": "@", "dot": "."}.get(m[1].lower(), m[1]))
    spoken = spoken_addresses(new.text)
    ends = [b for _, b in spoken]

    def write_out(m: re.Match) -> str:
        k = bisect_right(ends, m.start())
        inside = k < len(spoken) and spoken[k][0] <= m.start()
        return {"at": "@", "dot": "."}[m[1].lower()] if inside else m.group()

    if spoken:
        new.sub(_SPOKEN_PART, write_out)
    return new


def spans(text: str | None) -> list[tuple[str, int, int, bool]]:
    """Kind, start, stop and whether it was disguised, by start, then kind.

    Disguised finds that overlap a plain one are left out: that one says it already.
    """
    plain = plain_spans(text or "")
    found = [(*s, False) for s in plain]
    if text and may_be_disguised(text):
        new = rewrite(text)
        if new.text != text:
            starts, reach = [a for _, a, _ in plain], [0, *accumulate((b for _, _, b in plain), max)]
            for kind, start, stop in plain_spans(new.text):
                start, stop = new.starts[start], new.stops[stop - 1]
                if reach[bisect_left(starts, stop)] <= start:
                    found.append((kind, start, stop, True))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def find_personal_data(spark: SparkSession, text: Column) -> Column:
    """Column of SPANS; starts and stops count code points, stops are exclusive."""
    ship_package(spark)

    @F.pandas_udf(SPANS)
    def find_spans(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        names = ("kind", "start", "stop", "disguised")
        for texts in batches:
            yield pd.Series([[dict(zip(names, s)) for s in spans(t)] for t in texts], dtype=object)

    return find_spans(text)
