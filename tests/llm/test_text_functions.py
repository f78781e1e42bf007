"""Plain functions of the corpus operators against slower, simpler versions."""

import time
import os
import random
import re

import numpy as np
import pytest
import tiktoken
import xxhash

from shelfsort.llm import byte_bpe, decontamination, language, personal_data, simhash


@pytest.fixture(scope="module")
def codec():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        return byte_bpe.Codec(f.read())


def test_encoding_equals_tiktoken_and_decodes_exactly(codec):
    other = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=codec.ranks, special_tokens={})
    rng = random.Random(3)
    parts = ["the", " of", "  ", "\n", "\t", "don't", "É", "ß", "你好", "\x1c", " ", "١٢", "12", "!?", "🙂", "́", "x" * 90, "<|endoftext|>"]
    texts = ["", " ", "\n\n", "a" * 3000, *("".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(500))]
    for text in texts:
        packed = codec.encode(text)
        assert np.frombuffer(packed, "<u4").tolist() == other.encode_ordinary(text)
        assert codec.decode(packed) == text.encode()
    assert codec.encode(None) == b"" and codec.decode(None) == b""


def test_phrases_are_longest_matches():
    words = ["banana", "bandana", "ananas", "an", "an"]
    automaton = language.SuffixAutomaton(words)

    def phrases(word):
        at = count = 0
        while at < len(word):
            length = max([n for n in range(1, len(word) - at + 1) if any(word[at : at + n] in w for w in words)], default=1)
            at, count = at + length, count + 1
        return count

    rng = random.Random(5)
    for word in ["", "z", "zz", "zazz", *("".join(rng.choices("abndsz", k=rng.randint(1, 12))) for _ in range(2000))]:
        assert automaton.phrases(word) == phrases(word), word


def test_fingerprint_is_the_majority_of_shingle_hashes():
    def slow(text):
        words = re.findall(rb"[^\x20\x09-\x0D]+", text.encode().lower())
        runs = [words[i : i + 3] for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(b" ".join(run), 42) for run in runs]
        return sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) * 2 > len(hashes))

    texts = ["", " \n", "One", "one two", "a b c", "A  b\tC É d e f", "x y z", "a b c d " * 300]
    for text in texts:
        assert simhash.fingerprint_text(text) & (1 << 64) - 1 == slow(text)
    assert simhash.fingerprint_text(None) == 0


@pytest.mark.parametrize("max_bits", [0, 1, 2, 3])
def test_near_fingerprints_are_linked_like_by_all_pairs(max_bits):
    rng = np.random.default_rng(7)
    far = rng.integers(0, 2**63, 1500, dtype="uint64")
    near = far[:400] ^ (np.uint64(1) << rng.integers(0, 64, 400).astype("uint64"))
    for values in (np.concatenate([far, near]), np.arange(1500, dtype="uint64"), far[:1], far[:0]):
        values = np.unique(values)
        a, b = np.nonzero(np.bitwise_count(values[:, None] ^ values[None, :]) <= max_bits)
        assert (simhash.link_near(values, max_bits) == simhash._roots(len(values), a, b)).all()
        tree = simhash.ShardTree(values, len(values), max_bits, shard_size=100)
        places = [set(p) for p in tree.place(values)]
        assert all(places[i] & places[j] for i, j in zip(a, b))


def test_crowded_sets_are_linked_by_flipped_bits():
    rng = np.random.default_rng(1)
    values = np.unique(rng.integers(0, 2**14, 3000, dtype="uint64"))
    for max_bits in (1, 2, 3):
        a, b = np.nonzero(np.bitwise_count(values[:, None] ^ values[None, :]) <= max_bits)
        flips = simhash._near_by_flips(values, max_bits)
        assert (simhash._roots(len(values), *flips) == simhash._roots(len(values), a, b)).all()


def test_least_edits_equals_dynamic_programming():
    def slow(item, window):
        row = [0] * (len(window) + 1)
        for i, a in enumerate(item, 1):
            new = [i]
            for j, b in enumerate(window, 1):
                new.append(min(row[j - 1] + (a != b), row[j] + 1, new[-1] + 1))
            row = new
        return min(row)

    rng = random.Random(2)
    for _ in range(2000):
        item, window = ("".join(rng.choices("abc", k=n)) for n in (rng.randint(1, 9), rng.randint(0, 14)))
        masks = decontamination.letter_masks(item)
        assert decontamination.least_edits(masks, len(item), window) == slow(item, window)


def test_items_are_found_within_their_edit_budget():
    rng = random.Random(4)
    items = [(i, " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(30))) for i in range(5)]
    matcher = decontamination.Matcher([*items, (8, ""), (9, "short one")])
    item = items[2][1]
    budget = decontamination.edit_budget(len(item))
    letters = list(item)
    for at in rng.sample(range(len(item)), budget):
        letters[at] = "#"
    assert budget > 5
    assert matcher.find(f"before {''.join(letters)} after") == [(2, budget)]
    assert matcher.find("x" + item.upper().replace(" ", "\n ") + "y") == [(2, 0)]
    assert matcher.find(item[: len(item) // 2]) == []
    assert matcher.find("A Short\tone") == [(9, 0)]
    assert matcher.find(None) == matcher.find("") == []


def test_an_item_is_found_with_one_long_word_replaced():
    item = "the committee agreed on a straightforward reorganisation of all the harbours"
    found = decontamination.Matcher([(1, item)]).find(f"so {item.replace('harbours', 'railways')} then")
    assert len(item) == 76 and found == [(1, 6)]


def test_every_item_within_its_share_of_edits_is_found():
    rng = random.Random(8)
    near = 0
    for _ in range(1500):
        share = rng.choice([0.1, 0.2, 0.3])
        item = "".join(rng.choices("abcde", k=rng.randint(1, 70)))
        text = list("".join(rng.choices("abcde", k=9)) + item + "".join(rng.choices("abcde", k=9)))
        for _ in range(rng.randint(0, int(len(item) * share) + 2)):
            at = rng.randrange(len(text))
            text[at : at + 1] = rng.choice([[], ["a"], [text[at], "b"]])
        text = "".join(text)
        edits = decontamination.least_edits(decontamination.letter_masks(item), len(item), text)
        within = edits <= int(len(item) * share)
        near += within and edits > 0
        assert decontamination.Matcher([(1, item)], share).find(text) == [(1, edits)] * within, (item, text)
    assert near > 300


def test_plain_personal_data_equals_the_patterns():
    patterns = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda t: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda t: all(int(p) <= 255 for p in t.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", personal_data._is_card),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", personal_data._is_phone),
    }
    rng = random.Random(6)
    parts = ["a", "@", ".", "1", "25", "-", "+", "(", " ", "4", "b", "9.", "%", "4111111111111111", "+1 (555) 010-0000"]
    for _ in range(20000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 25)))
        found = [(k, *m.span()) for k, (p, holds) in patterns.items() for m in re.finditer(p, text) if holds(m.group())]
        found.sort(key=lambda s: (s[1], personal_data.KINDS.index(s[0])))
        assert personal_data.plain_spans(text) == found, text


@pytest.mark.parametrize(
    ("kind", "disguised"),
    # Invented identifiers.
    [
        ("email", "jo.doe (at) mail [dot] example [dot] org"),
        ("email", "jo at example dot com"),
        ("email", "jo at example dot ru"),
        ("email", "jo at mail dot example dot co dot nz"),
        ("email", "jo at example dot museum"),
        ("email", "ｊo@exаmple.com"),
        ("ip", "４２.144.35.254"),
        ("phone", "plus one five five five oh one oh nine nine nine nine"),
        ("card", "four one one one " + "one " * 11 + "one"),
    ],
)
def test_disguised_personal_data_maps_back_to_the_source(kind, disguised):
    text = f"É see {disguised}; then"
    assert [(k, text[a:b], hidden) for k, a, b, hidden in personal_data.spans(text)] == [(kind, disguised, True)]


def test_prose_holds_no_personal_data():
    for text in (None, "", "He looked at it. The dot is here; one or two of three (at noon).", "meet at the dot of noon"):
        assert personal_data.spans(text) == []
    for text in ("Look at the dot to the left.", "She stared at this dot now and then", "aim at each dot in turn", "jo at example dot nowhere"):
        assert personal_data.spans(text) == []


@pytest.mark.parametrize("part", ["a-", "1.", "%20", " ", "a.", "dot ", "at ", "one ", "( ", "a@", "x dot ", "+1 "])
def test_long_texts_are_searched_in_linear_time(part):
    text = f"jo at example dot com ж dot ( {part * (1_000_000 // len(part))} at dot [at] x"
    begun = time.process_time()
    found = personal_data.spans(text)
    assert time.process_time() - begun < 5 * 2.5  # seconds; the second factor is for slow machines
    assert ("email", 0, 21, True) in found


def test_spoken_names_of_several_parts():
    for address in ("jo dot doe at mail dot example dot org", "Jo.Doe at example dot com", "jo_1 dot x.y at a.b dot net", "jo@example dot com"):
        for before in ("", "- ", "see ", "a at "):
            found = [(k, (before + address)[a:b]) for k, a, b, _ in personal_data.spans(before + address + " now")]
            assert found == [("email", address)]
