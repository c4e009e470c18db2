"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words adjust their score."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone", "iban", "id_number")

# Each search starts where a match can start, so long runs of digits or letters are read once.
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
_ID_NUMBER = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")
_DIGIT = re.compile(r"[0-9]")

# How sure a confirmed match is without context, and the words nearby that make it surer or less sure.
_BASE_SCORE = {"email": 0.95, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.95, "id_number": 0.3}
_FOR = {
    "email": {"email", "mail", "contact", "write"}, "ip": {"ip", "address", "host", "server", "login"},
    "card": {"card", "visa", "mastercard", "credit", "payment"}, "phone": {"phone", "call", "tel", "mobile", "fax"},
    "iban": {"iban", "account", "bank"}, "id_number": {"ssn", "social", "security", "id", "passport"},
}
_AGAINST = {"example", "version", "isbn", "order", "invoice", "sample", "test", "serial"}
# Kinds whose pattern proves little are reported from this score on; the others always are.
_LEAST_SCORE = {"id_number": 0.5}
CONTEXT_CHARS = 40
_WORD = re.compile(r"[a-z]+")


def luhn(digits: str) -> bool:
    twice = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)
    return sum(twice[int(d)] if i % 2 else int(d) for i, d in enumerate(reversed(digits))) % 10 == 0


def mod97(iban: str) -> bool:
    """Whether the check digits of an IBAN without spaces are right."""
    return int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    end = 0
    for m in _DOMAIN.finditer(text):
        start = m.start()
        while start > end and (text[start - 1].isascii() and (text[start - 1].isalnum() or text[start - 1] in "._%+-")):
            start -= 1
        if start < m.start():
            end = m.end()
            yield start, end


def _proposals(text: str) -> Iterator[tuple[str, int, int]]:
    if "@" in text:
        for start, end in _emails(text):
            yield "email", start, end
    if not _DIGIT.search(text):
        return
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            yield "ip", *m.span()
    for m in _CARD.finditer(text):
        if len(m[0]) >= 16 and 16 <= len(digits := m[0].replace(" ", "").replace("-", "")) <= 19 and luhn(digits):
            yield "card", *m.span()
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 8 <= sum(c.isdigit() for c in m[0]) <= 15:
                yield "phone", *m.span()
    for m in _IBAN.finditer(text):
        if len(iban := m[0].replace(" ", "")) >= 15 and mod97(iban):
            yield "iban", *m.span()
    for m in _ID_NUMBER.finditer(text):
        yield "id_number", *m.span()


def find_spans(text: str) -> list[tuple[str, int, int, float]]:
    """(kind, start, end, score) of a text's personal data, by kind and start, in code points."""
    out = []
    for kind, start, end in _proposals(text):
        near = set(_WORD.findall((text[max(0, start - CONTEXT_CHARS): start] + " " + text[end: end + CONTEXT_CHARS]).lower()))
        score = _BASE_SCORE[kind] + 0.25 * bool(near & _FOR[kind]) - 0.25 * bool(near & _AGAINST)
        if score >= _LEAST_SCORE.get(kind, 0):
            out.append((kind, start, end, round(min(1.0, max(0.0, score)), 2)))
    return out


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))
    for batch in batches:
        found = [[dict(zip(("kind", "start", "end", "score"), s)) for s in find_spans(t.as_py() or "")] for t in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, kind)], names=["doc_id", "spans"])


def personal_data(docs: DataFrame) -> DataFrame:
    """(doc_id, spans) for every row of ``docs`` (doc_id, text).

    ``spans`` is an array of (kind, start, end, score), ordered by kind as in KINDS
    and by start, in code points with the end exclusive.  E-mail addresses, IPv4
    addresses, card numbers that pass Luhn and international phone numbers are
    always reported; IBANs if their mod-97 check holds; plain identity numbers only
    if the words around them speak for it.  Null and empty texts give no spans;
    repeated rows are reported each.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        _search, "doc_id long, spans array<struct<kind:string,start:int,end:int,score:double>>")


def span_digest(found: DataFrame, base: tuple[str, ...] = KINDS[:4]) -> DataFrame:
    """Counts and hashes of the spans of ``personal_data``, to compare runs without showing the data."""
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    of = lambda *kinds: F.filter("spans", lambda s: s["kind"].isin(*kinds))
    counts = [F.size(of(k)).cast("long").alias(f"n_{k}") for k in base]
    return found.select("doc_id", *counts, F.sha2(written(of(*base)), 256).alias("base_sha256"),
                        written(F.col("spans")).alias("spans"))
