"""Resampling against a plain version.  All texts are made up for the tests."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from citypicks.llm import checksums, importance

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans({c: c + 32 for c in range(65, 91)})


def test_checksums_of_spans_and_joined_strings():
    rng = random.Random(1)
    parts = [rng.randbytes(rng.choice([0, 1, 2, 7, 24, 25, 300])) for _ in range(900)]
    sizes = np.array([len(p) for p in parts])
    ends = np.cumsum(sizes)
    found = checksums.span_checksums(np.frombuffer(b"".join(parts), np.uint8), ends - sizes, ends)
    assert found.tolist() == [zlib.crc32(p) for p in parts]
    assert checksums.followed_by(found, 32).tolist() == [zlib.crc32(p + b" ") for p in parts]
    assert checksums.joined(found[:-1], found[1:], sizes[1:]).tolist() == [zlib.crc32(a + b) for a, b in zip(parts, parts[1:])]


def features(text):
    words = WORD.findall((text or "").translate(LOWER))
    return len(words), [" ".join(words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1)]


def test_resampling_matches_a_plain_version(spark):
    rng = random.Random(5)
    draw = lambda n: " ".join(rng.choice(["Alpha", "beta", "7up", "naïve", "ГОРОД", "x", "gamma-ray", "δ"]) for _ in range(n))
    rows = [(i, draw(rng.choice([0, 1, 2, 3, 15, 20, 21, 60])), 0) for i in range(400)]
    rows += [(400, None, 0), (401, "", 0), (402, "Alpha " * 30_000, 0), (403, "- - -", 0), (404, "a" * 5000, 0)]
    target = [draw(40) for _ in range(10)] + ["beta " * 50, None]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score int").repartition(5)
    got = {r.doc_id: tuple(r)[1:] for r in importance.resample(docs, spark.createDataFrame([(t,) for t in target], "text string"), percent=30).collect()}

    bucket = lambda f: zlib.crc32(f.encode()) % 10_000
    own = {i: features(t) for i, t, _ in rows}
    corpus, wanted = Counter(bucket(f) for _, fs in own.values() for f in fs), Counter(bucket(f) for t in target for f in features(t)[1])
    S, T, want = sum(corpus.values()), sum(wanted.values()), {}
    for i, (_, fs) in own.items():
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * (S + 10_000) / ((corpus[b] + 1) * (T + 10_000)))) for b in map(bucket, fs))
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        want[i] = [len(fs), weight, weight + math.floor(-1000 * math.log(-math.log((h + .5) / 4294967296))), None]
    eligible = sorted((i for i in own if own[i][0] >= 20), key=lambda i: (-want[i][2], i))
    for rank, i in enumerate(eligible[: 30 * len(eligible) // 100], 1):
        want[i][3] = rank
    assert got == {i: tuple(w) for i, w in want.items()}


def test_radix_sort_places_every_row(spark):
    rng = random.Random(8)
    rows = [(rng.choice([-5, 0, 7, 10**12]), rng.randrange(3000), "t") for _ in range(40_000)]
    df = spark.createDataFrame(rows, "a long, b long, place string").drop("place").repartition(7)
    found = importance.sorted_places(df, [("a", True), ("b", False)]).orderBy("place").collect()
    assert [r.place for r in found] == list(range(len(rows)))
    assert [(r.a, r.b) for r in found] == sorted(((a, b) for a, b, _ in rows), key=lambda r: (-r[0], r[1]))


def test_resampling_odd_tables(spark):
    docs = spark.createDataFrame([(1, "a b " * 20), (1, "a b " * 20), (None, "a b " * 20), (2, None)], "doc_id long, text string")
    nothing = spark.createDataFrame([], "text string")
    found = importance.resample(docs, nothing, percent=100).collect()
    assert sorted((r.doc_id or 0, r["rank"] or 0) for r in found) == [(0, 0), (1, 1), (1, 2), (2, 0)]
    assert importance.resample(docs.limit(0), nothing).collect() == []
    assert list(importance.word_runs(pa.array([], pa.string()))) == []
    assert importance.resample(docs.select("doc_id", F.lit("x").alias("text")), docs.select("text")).filter("rank is not null").isEmpty()
