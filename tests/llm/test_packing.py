"""Packed pieces give back every document's ids, and sequences are full."""

import os
import random
import zlib

import numpy as np
import pytest

from citypicks.llm.packing import best_fit, improve, pack_documents

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


def test_exchanges_empty_bins():
    rng = random.Random(3)
    for _ in range(30):
        lengths = [rng.choice([rng.randint(1, 100), rng.randint(300, 420)]) for _ in range(rng.randint(1, 300))]
        first = [[i] for i in range(len(lengths))] if rng.random() < .3 else best_fit(lengths, 1000)
        bins = improve([list(b) for b in first], lengths, 1000)
        assert sorted(i for b in bins for i in b) == list(range(len(lengths)))
        assert all(sum(lengths[i] for i in b) <= 1000 for b in bins)
        assert len(bins) <= len(first) and len(bins) <= -(-sum(lengths) // 1000) * 11 / 9 + 1


def test_exchange_that_best_fit_misses():
    lengths = [5, 4, 3, 3, 3, 2]
    assert len(best_fit(lengths, 10)) == 3 and len(improve(best_fit(lengths, 10), lengths, 10)) == 2


def test_search_goes_beyond_the_emptiest_bins():
    # The 80 emptiest bins can't exchange anything among themselves; with the fuller ones they can.
    stuck, lengths = 80, [501] * 80 + [520, 520, 520, 520, 520, 430, 430, 430, 430, 430, 50, 50, 50, 50, 50, 300]
    bins = [[i] for i in range(stuck)] + [[stuck + i, stuck + 5 + i] for i in range(5)] + [[*range(stuck + 10, stuck + 16)]]
    assert len(improve(bins, lengths, 1000)) < len(bins)


@pytest.mark.skipif(not os.path.exists(FILE), reason="needs the vocabulary file")
def test_round_trip(spark):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(FILE)
    rng = random.Random(5)
    parts = ["word", "don't", " 's", "\n", "\n\n", "  ", "\t", "é", "12", "...", " ", "\x1c", "<|endoftext|>", "ab-c", "end.", "so?!", "é,", "a1.", "'ll", " ", " "]
    texts = [None, "", " ", "a", "\na", "a\n", "one two\nthree", "long text, " * 5000, "x" * 20_000]
    texts += [(" " if rng.random() < .5 else "").join(rng.choice(parts) for _ in range(rng.randint(1, 30))) for _ in range(400)]
    rows = [(i // 2 if i < 8 else i, t, 5) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, length int")
    got = pack_documents(df, FILE, capacity=64, keep_ids=True).collect()
    want = sorted((d, plain.encode(t or "", add_special_tokens=False).ids + [0]) for d, t, _ in rows if d >= 4)
    docs, places = {}, {}
    for r in got:
        assert r.length == len(r.ids) <= 64 and r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        docs.setdefault(r.doc_id, []).append((r.piece, r.start, r.ids))
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    back = []
    for d, pieces in docs.items():
        if d >= 4:
            ids = []
            for k, (piece, start, own) in enumerate(sorted(pieces)):
                assert (piece, start) == (k, len(ids))
                assert k == 0 or len(own) == 64
                ids += own
            back.append((d, ids))
    assert sorted(back) == want
    assert sum(r.doc_id < 4 for r in got) >= 8
    for spans in places.values():
        at = 0
        for offset, length in sorted(spans):
            assert offset == at
            at += length
        assert at <= 64


@pytest.mark.skipif(not os.path.exists(FILE), reason="needs the vocabulary file")
def test_sequences_follow_the_order(spark):
    rng = random.Random(7)
    rows = [(i, "word " * rng.randint(1, 60), i // 10, i % 10) for i in range(9000)]
    mixed = spark.createDataFrame(rng.sample(rows, len(rows)), "doc_id long, text string, slot long, place long").repartition(6)
    got = pack_documents(mixed, FILE, capacity=64, order=("slot", "place")).orderBy("sequence_id", "offset").collect()
    assert sorted(r.doc_id for r in got) == list(range(9000))
    assert all(abs(r.doc_id - k) < 3000 for k, r in enumerate(got))


@pytest.mark.skipif(not os.path.exists(FILE), reason="needs the vocabulary file")
def test_no_rows(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), FILE).collect() == []
