"""The n-gram join against a comparison of all pairs."""

import random
import re

from citypicks.llm.ngram_join import ngram_components


def expected(rows, words, percent):
    sets = {}
    for doc, text in rows:
        w = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc] = {tuple(w[i:i + words]) for i in range(max(1, len(w) - words + 1))} if w else set()
    root = {d: d for d in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {d: (len(s), find(d)) for d, s in sets.items()}


def rows_of(seed):
    """Made-up texts: copies, edited copies, chains of edits, a passage shared by many, short and empty ones."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 4)))
    base = [[word() for _ in range(rng.randint(5, 90))] for _ in range(12)]
    passage = [word() for _ in range(30)]
    texts = [None, "", " \n\t", "one", "One", "one two", "one two", "a b c", "x " * 3000, "x " * 2000]
    for b in base:
        texts += [" ".join(b)] * rng.randint(1, 4)
        for _ in range(rng.randint(0, 25)):
            b = list(b)
            for _ in range(rng.choice([1, 1, 2, 4])):
                b[rng.randrange(len(b))] = word()
            texts.append((" " if rng.random() < .9 else "\n ").join(b).upper() if rng.random() < .2 else " ".join(b))
        texts.append(" ".join(passage + [word() for _ in range(8)]))
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_components_equal_all_pairs(spark):
    for seed, words, percent in [(1, 3, 90), (2, 5, 80), (3, 3, 70)]:
        rows = rows_of(seed)
        df = spark.createDataFrame([(d, t, 7) for d, t in rows], "doc_id long, text string, component long")
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_components(df, words, percent).collect()}
        assert got == expected(rows, words, percent)


def test_no_rows(spark):
    assert ngram_components(spark.createDataFrame([], "doc_id long, text string")).collect() == []
