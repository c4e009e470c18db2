"""Spelling variants against a plain comparison.  All words are made up for the tests."""

import random

from citypicks.llm import spelling


def near(a, b):
    """Whether one inserted, deleted or replaced letter turns a into b."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_variants_match_a_plain_comparison(spark):
    rng = random.Random(3)
    counts = {}
    for _ in range(60):
        word = "".join(rng.choice("abéz") for _ in range(rng.randint(1, 7)))
        for _ in range(8):
            counts[word] = rng.choice([1, 2, 5, 10, 25, 50, 130, 700])
            i = rng.randrange(len(word))
            word = rng.choice([word[:i] + word[i + 1:], word[:i] + "b" + word[i:], word[:i] + "é" + word[i + 1:]]) or "a"
    counts |= {"w" * 5000: 3, "w" * 5001: 90, "x" + "w" * 4999: 2, "ж𝒳": 9, "ж𝒴": 1}
    others = {w: [v for v in counts if near(w, v)] for w in counts}
    form = {}
    for w, own in others.items():
        if own and counts[best := min(own, key=lambda v: (-counts[v], v))] >= 5 * counts[w]:
            form[w] = best

    def root(w):
        return root(form[w]) if w in form else w

    words = spark.createDataFrame([*counts.items(), ("", 5), (None, 5), ("nothing", None)], "word string, n long")
    got = {r.word: tuple(r)[1:] for r in spelling.spelling_variants(words).collect()}
    assert got == {w: (form.get(w), root(w), n, len(others[w]), counts.get(form.get(w))) for w, n in counts.items()}
    assert any(form.get(f) for f in form.values())


def test_small_filters_lose_nothing(spark, monkeypatch):
    rng = random.Random(4)
    words = spark.createDataFrame([("".join(rng.choice("abcd") for _ in range(6)), i) for i in range(1500)], "word string, n long").dropDuplicates(["word"])
    want = {tuple(r) for r in spelling.near_words(words).collect()}
    monkeypatch.setattr(spelling, "FILTER_CELLS", 4)
    assert {tuple(r) for r in spelling.near_words(words).collect()} == want and len(want) > 1000


def test_word_counts(spark):
    rows = [("Straßen STRAßEN, straßen× œuvres Éclairé",), ("éclairé 'abcdef'abcdefg abcde", ), (None,), ("",), ("abcdef " * 20_000,)]
    docs = spark.createDataFrame(rows, "text string")
    found = {r.word: r.n for r in spelling.word_counts(docs, 6, 1).collect()}
    assert found == {"straßen": 2, "straßen×": 1, "Éclairé": 1, "éclairé": 1, "abcdef": 20_001, "abcdefg": 1}
    assert {r.word for r in spelling.word_counts(docs, 6, 2).collect()} == {"straßen", "abcdef"}
    assert spelling.spelling_variants(spelling.word_counts(docs.limit(0))).collect() == []
