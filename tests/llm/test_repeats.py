"""Repeated passages against a search for every string.  All texts here are made up for the tests."""

import random

import numpy as np
import pyarrow as pa

from citypicks.llm import repeats
from citypicks.llm.repeats import remove_repeats


def expected(rows, length):
    seen, out = set(), {}
    for doc, text in sorted(rows):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            passage = data[i: i + length]
            if passage in seen:
                gone[i: i + length] = b"\1" * length
            seen.add(passage)
        runs = sum(g and (i == 0 or not gone[i - 1]) for i, g in enumerate(gone))
        out[doc] = len(data), sum(gone), runs, bytes(b for b, g in zip(data, gone) if not g)
    return out


def test_equals_search_for_every_string(spark):
    rng = random.Random(6)
    text = lambda n: "".join(rng.choice("abcdefgh \n") if rng.random() < .98 else rng.choice("é😀\0") for _ in range(n))
    shared = [text(n) for n in (60, 99, 100, 101, 130, 163, 164, 400, 3000)]
    texts = [None, "", "a" * 99, "a" * 100, "b" * 101, "ab" * 700, "abc" * 50, "a" * 5000, "é" * 300, shared[-1][:1500] + "x" + shared[-1][1500:]]
    for _ in range(120):
        parts = [text(rng.randint(0, 150))]
        for _ in range(rng.randint(0, 4)):
            s = rng.choice(shared)
            a = rng.choice([0, 0, rng.randint(0, len(s) // 2)])
            parts += [s[a: rng.choice([len(s), rng.randint(a, len(s))])], text(rng.choice([0, 1, 80]))]
        texts += ["".join(parts)] * rng.choice([1, 1, 1, 3])
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    df = spark.createDataFrame([(d, t, 1) for d, t in rows], "doc_id long, text string, start int").repartition(5)
    got = {r.doc_id: (r.n_bytes, sum(x.end - x.start for x in r.removed), len(r.removed), bytes(r.kept)) for r in remove_repeats(df).collect()}
    want = expected(rows, 100)
    wrong = {d: (got.get(d, ())[:3], want[d][:3]) for d in want if got.get(d) != want[d]}
    assert not wrong


def test_no_rows(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_large_groups_are_sorted_in_parts(monkeypatch):
    rng = random.Random(7)
    shared = bytes(rng.choice(b"abc") for _ in range(60))
    texts = [bytes(rng.choice(b"xyz") for _ in range(rng.randint(0, 9))) + shared[rng.randint(0, 9):rng.randint(30, 60)] for _ in range(300)]

    def found():
        return sorted((size, sorted(zip(text.tolist(), offset.tolist()))) for size, text, offset in repeats.maximal_repeats(texts, np.zeros(300, np.int64), 20))

    whole = found()
    monkeypatch.setattr(repeats, "SUFFIXES_SORTED", 40)
    monkeypatch.setattr(repeats, "TEXTS_HASHED", 7)
    monkeypatch.setattr(repeats, "SUFFIXES_HELD", 900)
    assert found() == whole and len(whole) > 50


def test_covered_runs_equal_all_later_occurrences(monkeypatch):
    rng = random.Random(8)
    shared = bytes(rng.choice(b"abc") for _ in range(60))
    texts = [shared[rng.randint(0, 9):rng.randint(30, 60)] + bytes(rng.choice(b"xyz") for _ in range(rng.randint(0, 9))) for _ in range(400)]
    rows = pa.RecordBatch.from_arrays([pa.array(np.sort(rng.choices(range(6), k=400))), pa.array([rng.randint(0, 40) for _ in texts]),
                                       pa.array([rng.randint(0, 500) for _ in texts], pa.int32()), pa.array(texts, pa.binary())], names=["anchor", "doc_id", "start", "bytes"])
    monkeypatch.setattr(repeats, "ROWS_HELD", 500)

    def covered(found):
        return {(r["doc_id"], i) for b in found for r in b.to_pylist() if (r.get("first_doc"), r.get("first_start")) != (r["doc_id"], r["start"])
                for i in range(r["start"], r["start"] + r["size"])}

    everything, runs = (list(repeats._repeats(20, short)(iter([rows]))) for short in (False, True))
    assert len(everything) > 2 and covered(runs) == covered(everything)
    assert sum(b.num_rows for b in runs) < sum(b.num_rows for b in everything) / 10
