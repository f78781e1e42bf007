"""What a worker remembers stays within its bytes and goes with its stage."""

import sys

from shelfsort.llm import worker_memory


def test_words_are_forgotten_when_memory_is_full():
    asked = []
    words = worker_memory.Remembered(lambda w: asked.append(w) or w.upper(), most_bytes=20_000)
    for i in range(1000):
        assert words[f"w{i}"] == f"W{i}" and words["often"] == "OFTEN"
        held = [*words.items(), *words.older.items()]
        assert sum(sys.getsizeof(x) for pair in held for x in pair) + 100 * len(held) <= 20_000
    assert asked.count("often") == 1
    long = "x" * 100
    assert words[long] == long.upper() == words[long] and asked.count(long) == 2


def test_a_new_stage_frees_what_it_does_not_ask_for(monkeypatch):
    stage = [1]

    class Context:
        get = staticmethod(lambda: Context)
        stageId = staticmethod(lambda: stage[0])

    monkeypatch.setattr(worker_memory, "TaskContext", Context)
    built = []

    def ask(key):
        return worker_memory.kept(key, lambda: built.append(key) or [key])

    ask("a"), ask("b"), ask("a")
    stage[0] = 2
    ask("a"), ask("b")
    assert built == ["a", "b"]
    stage[0] = 3
    ask("c")
    assert not worker_memory._earlier and [*worker_memory._kept] == ["c"]
    ask("a")
    assert built == ["a", "b", "c", "a"]
    stage[0] = 4
    worker_memory.free_earlier()
    assert not worker_memory._earlier and not worker_memory._kept
    ask("b"), worker_memory.free_earlier(), ask("b")
    assert built == ["a", "b", "c", "a", "b"]
