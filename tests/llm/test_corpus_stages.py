"""Toxicity, boilerplate lines, source mixing and the pipeline.  All texts here are made up for the tests."""

import os
import random
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from citypicks.llm import mixing, toxicity
from citypicks.llm.templates import drop_recurring_lines

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words(rng, n):
    return " ".join("".join(rng.choice("abdeiklmnorstu") for _ in range(rng.randint(2, 7))) for _ in range(n))


def test_nearest_examples_and_scores_are_exact(monkeypatch):
    monkeypatch.setattr(toxicity, "COMMON_TERMS", 20)
    rng, size = np.random.default_rng(3), 300
    weight = (1 + rng.random(size)) * np.where(rng.random(size) < .1, 1, .1)
    chance = 1 / np.arange(1, size + 1)

    def draw(least=1):
        terms = np.sort(rng.choice(size, rng.integers(least, 12), replace=False, p=chance / chance.sum()))
        return terms, rng.integers(1, 4, len(terms))

    def dense(terms, times):
        v = np.zeros(size)
        v[terms] = (1 + np.log(times)) * weight[terms]
        return v / max(1e-9, np.linalg.norm(v))

    examples, texts = [draw(0) for _ in range(900)], [draw(0) for _ in range(300)]
    toxic = (rng.random(900) < .3).astype(int)
    index = toxicity.ExampleIndex(np.arange(900), toxic, examples, weight)
    rows = np.stack([dense(*e) for e in examples])
    for text, (found, cosines), (score, evidence) in zip(texts, index.nearest(texts), index.scores(texts)):
        every = rows @ dense(*text)
        best = np.sort(every[every > 0])[::-1][:toxicity.NEIGHBOURS]
        assert np.allclose(best, cosines, atol=1e-5) and np.allclose(every[evidence], cosines, atol=1e-5)
        votes = every[evidence] ** 4
        assert abs(score - ((votes * toxic[evidence]).sum() + toxic.mean() / 2) / (votes.sum() + .5)) < 1e-4


def test_held_out_toxicity(spark):
    rng = random.Random(2)
    bad = ["grubnok", "snarvel", "plitch"]
    rows = []
    for i in range(600):
        text = words(rng, rng.randint(5, 60)).split()
        if i % 5 == 0:
            text[rng.randrange(len(text))] = rng.choice(bad) + rng.choice(["", "s", "ed,", "!"])
        rows.append((i, " ".join(text), "en", "a", 0))
    rows += [(600, None, None, None, None), (601, "", None, None, None), (602, "x " * 100_000 + "grubnok", None, None, None), (602, "grubnok", None, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 5 == 0), 1) for i in range(300)] + [(1, None, 1), (None, 1, 1), (9999, 1, 1)], "doc_id long, toxic int, text int")
    got = toxicity.toxicity_scores(docs, labels).collect()
    assert len(got) == len(rows) and all(0 <= r.score <= 1 and r.predicted == (r.score >= .3) for r in got)
    held = [(r.doc_id % 5 == 0, r.predicted) for r in got if 300 <= r.doc_id < 600]
    assert sum(t != p for t, p in held) <= 3
    assert all(r.predicted for r in got if r.doc_id == 602) and not any(r.predicted for r in got if r.doc_id in (600, 601))
    assert {r.score for r in toxicity.toxicity_scores(docs, labels.limit(0)).collect()} == {0.0}
    assert toxicity.toxicity_scores(docs.limit(0), labels).collect() == []


def test_recurring_lines_go_but_for_the_first_document(spark):
    rng = random.Random(8)
    own = {i: [words(rng, 12) for _ in range(4)] for i in range(60)}
    rows = []
    for i, lines in own.items():
        text = list(lines)
        if i >= 5:
            text.insert(rng.randint(0, 4), "All rights reserved by us")
        if 10 <= i < 40:
            text.append(f"Printed on {i} May by {words(rng, 1)} for the public archive")
        if i in (50, 51, 52):
            text.append("Seen in three documents only")
        rows.append((i, "\n".join(text), "en", "a", 1))
    rows += [(60, None, None, None, None), (61, "", None, None, None), (None, "All rights reserved by us", None, None, None),
             (62, "All rights reserved by us\n\nAll rights reserved by us", None, None, None), (63, "ok\n" * 5000 + "end", None, None, None)]
    got = {r.doc_id: r for r in drop_recurring_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(got) == len(rows)
    for i, lines in own.items():
        kept = [x for x in got[i].text.split("\n") if x not in lines]
        assert [x for x in got[i].text.split("\n") if x in lines] == lines
        want = (i == 5) + (i == 10) + (i in (50, 51, 52))
        assert len(kept) == want, (i, kept)
    assert (got[60].text, got[61].text, got[62].text, got[62].n_dropped) == (None, "", "", 2)
    assert got[None].text and got[63].text == rows[-1][1]


def test_different_lines_are_no_template(spark):
    rng = random.Random(9)
    rows = []
    for i in range(40):
        own = [f"He went to {words(rng, 1)}{'x' * i}", " ".join(str(rng.randint(0, 999)) for _ in range(5)), f"Total {i} {i + 1} {i + 2} {i + 3}",
               "It is said " + words(rng, 9), "It is said that " + " ".join(rng.choice("abcdefgh") * 3 for _ in range(8))]
        rows.append((i, "\n".join([*own, "We use cookies to improve this site"]), "en", "a", 1))
    got = {r.doc_id: r for r in drop_recurring_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert all(got[i].text == (text if i == 0 else text.rsplit("\n", 1)[0]) for i, text, *_ in rows)


def test_short_lines_recur_when_equal(spark):
    rows = [(i, f"Read more\nSection {i}\n{i % 2}\n\n本サイトの全ての権利を保有します\nOwn {'x' * i}", "en", "a", 1) for i in range(30)]
    got = {r.doc_id: r for r in drop_recurring_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got[0].text == rows[0][1]
    assert all(got[i].text == f"Section {i}\n{i % 2}\n\nOwn {'x' * i}" for i in range(1, 30))


def test_schedule_stays_within_one_block():
    rng = random.Random(1)
    cases = [{str(i): rng.random() ** 4 + 1e-6 for i in range(rng.randint(1, 40))} for _ in range(20)]
    cases += [{"a": 1 / 3} | {str(i): 2 / 3 / n for i in range(n)} for n in (20, 500, 2000)]
    for weights in cases:
        total, done = sum(weights.values()), Counter()
        order = mixing.schedule(weights, {s: int(3000 * w / total) + 2 for s, w in weights.items()})
        for t, (source, block, slot) in enumerate(order[:3000], 1):
            assert (block, slot) == (done[source], t - 1)
            done[source] += 1
            if t % 50 == 0:
                assert all(abs(done[s] - t * w / total) < 1 + 1e-9 for s, w in weights.items())


def test_every_source_has_its_weight(spark):
    docs = spark.createDataFrame([(i, "x" * 99, "en", f"site {i % 700}", 99) for i in range(2100)], SCHEMA)
    weights = mixing.balanced_weights(docs)
    assert len(weights) == 700 and len(set(weights.values())) == 1
    got = mixing.mix_sources(docs, weights, blocks=2100).orderBy("slot", "place").collect()
    assert all(len({r.source for r in got[k: k + 700]}) == 700 for k in (0, 700, 1400))


def test_mixed_order(spark):
    rng = random.Random(4)
    rows = [(i, "x" * rng.randint(0, 99), "en", rng.choice("aaaab"), i) for i in range(6000)] + [(1, None, None, None, None), (1, "", None, "new", None)]
    got = mixing.mix_sources(spark.createDataFrame(rows, SCHEMA), {"a": 1, "b": 1}, blocks=600).orderBy("slot", "place").collect()
    assert Counter(r.doc_id for r in got) == Counter(r[0] for r in rows)
    blocks = []
    for r in got:
        assert not blocks or r.slot >= blocks[-1][0]
        if not blocks or blocks[-1] != (r.slot, r.mixed_source):
            blocks.append((r.slot, r.mixed_source))
    assert len({s for s, _ in blocks}) == len(blocks)
    first = Counter(s for _, s in blocks[:80])
    assert abs(first["a"] - first["b"]) <= 2
    assert mixing.mix_sources(spark.createDataFrame([], SCHEMA), {}).collect() == []


def test_the_schedule_does_not_grow_with_the_texts(spark, monkeypatch):
    sizes, schedule = [], mixing.schedule
    monkeypatch.setattr(mixing, "schedule", lambda weights, blocks: sizes.append(sum(blocks.values())) or schedule(weights, blocks))
    for length in (10, 10_000):
        docs = spark.createDataFrame([(i, "x" * length, "en", f"site {i % 7}", length) for i in range(700)], SCHEMA)
        assert mixing.mix_sources(docs, {"site 1": 2, mixing.OTHERS: 1}, blocks=50).count() == 700
    assert max(sizes) <= 52


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the vocabulary file")
@pytest.mark.parametrize("folder", ["sf0.001"])
def test_pipeline(spark, data_dir, folder):
    packed = corpus_pipeline.run(spark, f"{data_dir}/{folder}")
    fill = packed.groupBy("sequence_id").sum("length").collect()
    assert fill and all(r[1] <= 2048 for r in fill)
    assert packed.select("doc_id").distinct().count() > 100
