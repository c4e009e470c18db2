"""Language models against plain Kneser-Ney, and how well they do on texts kept apart.  Texts in here are made up for the tests."""

import math
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from citypicks.llm import language

TEXTS = ["Das ist ein Haus, das ist 1 Baum.", "das Haus ist da und das Boot", "ein Hund und ein Baum sind da"]


def plain_model(texts):
    """P(character | characters before it) by interpolated Kneser-Ney, written out as defined."""
    runs = Counter()
    for t in texts:
        t = "   " + re.sub(" +", " ", "".join(c.lower() if c.isalpha() else " " for c in t))
        runs.update(t[i:i + 4] for i in range(len(t) - 3))
    levels = [runs]
    for _ in range(3):
        levels.insert(0, Counter(r[1:] for r in levels[0]))

    def p(run):
        if not run:
            return 1 / 65536
        level = levels[len(run) - 1]
        ones, twos = (sum(n == k for n in level.values()) for k in (1, 2))
        d = max(.1, min(.9, ones / max(1, ones + 2 * twos)))
        alike = [n for r, n in level.items() if r[:-1] == run[:-1]]
        if not alike:
            return p(run[1:])
        return max(0, level[run] - d if run in level else 0) / sum(alike) + d * len(alike) / sum(alike) * p(run[1:])
    return p


def test_probabilities_match_plain_kneser_ney(spark):
    rows = [(t, "de") for t in TEXTS] + [("the cat and the hat", "en"), ("a cat", "en")]
    models = language._learn(spark.createDataFrame(rows, "text string, lang string"))
    assert models.names == ["de", "en"]
    text = "das boot ist xan 𝒳"
    letters = np.array([ord(c) for c in "   " + text], np.uint32)
    got = models.log_probabilities(language._hashes(letters), np.arange(3, len(letters)))
    for k, texts in enumerate((TEXTS, [t for t, lang in rows if lang == "en"])):
        p = plain_model(texts)
        want = [math.log(p(("   " + text)[i - 3:i + 1])) for i in range(3, len(text) + 3)]
        assert np.allclose(got[:, k], want, atol=1e-4)


def test_held_out_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "text", "lang")
    apart = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = language.detect_language(docs, docs.filter(~apart)).withColumnRenamed("lang", "found")
    right = found.join(docs.filter(apart & F.col("lang").isNotNull()), "doc_id").agg(F.avg((F.col("found") == F.col("lang")).cast("double"))).first()[0]
    assert right >= 0.98


def test_odd_texts(spark):
    rows = [(i, text, lang) for i, (text, lang) in enumerate([(t + str(k), "de") for k in range(40) for t in TEXTS] + [(f"the cat and the hat {k}", "en") for k in range(60)])]
    odd = [(1000, None, "de"), (1001, "", None), (1002, "12 -- 3!", "en"), (1003, "das " * 50_000, None), (1003, "the", None), (None, "the hat", None), (1004, "жжж ", None)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string").withColumn("score", F.lit("x"))
    found = [r for r in language.detect_language(docs, docs).collect() if r.doc_id is None or r.doc_id >= 1000]
    assert sorted((r.doc_id or 0, r.lang) for r in found if r.doc_id != 1004) == [
        (0, "en"), (1000, "und"), (1001, "und"), (1002, "und"), (1003, "de"), (1003, "en")]
    assert all((r.score == 0) == (r.lang == "und") and 0 <= r.score <= 1 for r in found)
    assert [r.rejected for r in found if r.doc_id == 1004] == [True]
    assert {r.lang for r in language.detect_language(docs, docs.limit(0)).collect()} == {"und"}
    assert language.detect_language(docs.limit(0), docs).collect() == []
