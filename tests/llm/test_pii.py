"""Personal data: the quick searches against the plain patterns.  All data here are made up for the tests."""

import random
import re

from citypicks.llm.pii import KINDS, find_spans, luhn, personal_data, span_digest


def plain(text):
    """The four basic kinds, by their patterns as they read."""
    out = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    out += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) <= 255 for p in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[ -]", "", m[0])
        if 16 <= len(digits) <= 19 and luhn(digits):
            out.append(("card", *m.span()))
    return out + [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 8 <= len(re.sub("[^0-9]", "", m[0])) <= 15]


def test_same_spans_as_the_plain_patterns():
    rng = random.Random(4)
    parts = ["a", "b@", "c.d", "@", ".", "1", "25", "300", "1.2.3.4", "4111 1111 1111 1111", "4111111111111111", "+1 (555) 010-9999", "-", " ", "é", "+", "(", "x@y.zz", "12", "%"]
    for _ in range(20_000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 12)))
        assert [s[:3] for s in find_spans(text) if s[0] in KINDS[:4]] == plain(text), text


def test_checksums_and_context():
    kinds = lambda text: [s[0] for s in find_spans(text)]
    assert kinds("to GB82 WEST 1234 5698 7654 32 now") == ["iban"]
    assert kinds("to GB83 WEST 1234 5698 7654 32 now") == []
    assert kinds("her ssn is 078-05-1120") == ["id_number"] and kinds("part 078-05-1120") == []
    assert find_spans("call +1 555 010 9999")[0][3] > find_spans("see +1 555 010 9999")[0][3]


def test_long_runs_take_linear_time():
    for unit in ("1", "1.", "a", "a@", "+1(", "@a.", "1 "):
        find_spans(unit * 100_000)


def test_frame(spark):
    rows = [(1, "é a@b.cc 10.0.0.1", 1), (1, "é a@b.cc 10.0.0.1", 1), (2, None, 1), (3, "", 1), (None, "a@b.cc", 1)]
    df = spark.createDataFrame(rows, "doc_id long, text string, spans int")
    got = sorted(((r.doc_id or 0, r.n_email, r.n_ip, r.spans) for r in span_digest(personal_data(df)).collect()))
    assert got == [(0, 1, 0, "email:0:6"), (1, 1, 1, "email:2:8,ip:9:17"), (1, 1, 1, "email:2:8,ip:9:17"), (2, 0, 0, ""), (3, 0, 0, "")]
    assert personal_data(df.limit(0)).collect() == []
