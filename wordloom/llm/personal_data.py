"""Find personal data: patterns propose spans, checksums confirm them, context scores them.

E-mail addresses, IP addresses, card numbers and international phone numbers stand on
their own pattern and check.  Bank account numbers (mod 97), national identity numbers and
national phone numbers are looser shapes; they count only if their score, raised by a
passed checksum and by telling words just before them, reaches a threshold.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.llm.batches import add_columns

DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = re.compile(r"[A-Za-z0-9._%+-]+\Z")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+)(?:\.[0-9]+)(?:\.[0-9]+)")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
ACCOUNT = re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b")
IDENTITY = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")
NATIONAL_PHONE = re.compile(r"(?<![0-9+.-])\(?0?[0-9]{2,4}\)?[ /-][0-9]{3,4}[ -]?[0-9]{3,5}(?![.-]?[0-9])")
DIGIT = re.compile(r"[0-9]")

# Score of a shape by itself, and the words before it that make it likelier.
LOOSE = {
    "account": (0.3, re.compile(r"\b(?:iban|account|konto|compte|cuenta)\b", re.I)),
    "identity": (0.3, re.compile(r"\b(?:ssn|social security|identity|insurance)\b", re.I)),
    "national_phone": (0.2, re.compile(r"\b(?:phone|tel|telephone|call|mobile|fax|telefon|téléphone|teléfono)\b", re.I)),
}
KINDS = ("email", "ip", "card", "phone", *LOOSE)
CONTEXT_CHARS = 40
CONTEXT_SCORE = 0.5
CHECKSUM_SCORE = 0.5
ACCEPTED = 0.6


class Span(NamedTuple):
    """Code points [start, end) of a text; `firm` spans need no context."""

    kind: str
    start: int
    end: int
    score: float
    firm: bool


def luhn(digits: str) -> bool:
    """Whether the last digit checks the others by the Luhn formula."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def mod97(account: str) -> bool:
    """Whether an international bank account number leaves 1 modulo 97."""
    moved = account[4:] + account[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost non-overlapping addresses, sought from each @ outwards in linear time."""
    done, at = 0, text.find("@")
    while at >= 0:
        begin = at
        while begin > done and LOCAL.match(text[begin - 1]):
            begin -= 1
        found = DOMAIN.match(text, at + 1) if begin < at else None
        done = found.end() if found else at + 1
        if found:
            yield begin, done
        at = text.find("@", done)


def _digits(text: str) -> str:
    return "".join(DIGIT.findall(text))


def _loose(text: str, kind: str, pattern: re.Pattern, valid=None) -> Iterator[Span]:
    shape, words = LOOSE[kind]
    for m in pattern.finditer(text):
        if valid and not valid(m[0].replace(" ", "")):
            continue
        near = bool(words.search(text, max(0, m.start() - CONTEXT_CHARS), m.start()))
        score = shape + CHECKSUM_SCORE * bool(valid) + CONTEXT_SCORE * near
        if score >= ACCEPTED:
            yield Span(kind, m.start(), m.end(), min(score, 1.0), False)


def find_spans(text: str | None) -> list[Span]:
    """All spans of a text by kind, then start; a null text has none."""
    spans: list[Span] = []
    if not text:
        return spans
    if "@" in text:
        spans += [Span("email", a, b, 0.9, True) for a, b in emails(text)]
    if not DIGIT.search(text):
        return spans
    spans += [Span("ip", *m.span(), 0.7, True) for m in IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 13 and 13 <= len(digits := _digits(m[0])) <= 19 and luhn(digits):
            spans.append(Span("card", *m.span(), 0.9, True))
    if "+" in text:
        spans += [Span("phone", *m.span(), 0.8, True) for m in PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    taken = [(s.start, s.end) for s in spans]
    for kind, pattern, valid in (("account", ACCOUNT, mod97), ("identity", IDENTITY, None), ("national_phone", NATIONAL_PHONE, None)):
        for span in _loose(text, kind, pattern, valid):
            if not any(a < span.end and span.start < b for a, b in taken):
                spans.append(span)
    return spans


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add `spans`, the personal data found in each text, by kind and start.

    An input column named `spans` is replaced; all others pass unchanged.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64()), ("firm", pa.bool_())]))

    def compute(column: pa.Array) -> dict[str, pa.Array]:
        return {"spans": pa.array([[s._asdict() for s in find_spans(t)] for t in column.to_pylist()], kind)}

    return add_columns(docs, compute, "spans array<struct<kind:string,start:long,end:long,score:double,firm:boolean>>", text)


def redact(text: str | None) -> str | None:
    """Replace every span by its kind in angle brackets; overlapping spans become one."""
    out, done = [], 0
    for span in sorted(find_spans(text), key=lambda s: (s.start, -s.end)):
        if span.start >= done:
            out += [text[done : span.start], f"<{span.kind.upper()}>"]
        done = max(done, span.end)
    return text if not out else "".join(out) + text[done:]


def redact_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """The same rows with the personal data in `text` replaced by placeholders; null stays null."""
    columns = docs.columns
    compute = lambda column: {"redacted text": pa.array([redact(t) for t in column.to_pylist()], pa.string())}
    clean = add_columns(docs, compute, "`redacted text` string", text)
    return clean.withColumn(text, F.col("redacted text")).select(*columns)


def personal_data_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and positions of the personal data in every document."""
    found = find_personal_data(spark.read.parquet(os.path.join(folder, "documents.parquet")).select("doc_id", "text"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *map(count, ("email", "ip", "card", "phone")),
        F.sha2(listed(F.filter("spans", lambda s: s["firm"])), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
