"""Personal data spans against the plain patterns, checksums and context; all data here is made up."""

from __future__ import annotations

import hashlib
import random
import re

from wordloom.llm.personal_data import find_spans, luhn, mod97, personal_data_digests, redact, redact_personal_data


def plainly(text):
    """The firm kinds by their patterns alone."""
    digits = lambda s: re.sub("[^0-9]", "", s)
    kinds = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(x) <= 255 for x in s.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda s: 13 <= len(digits(s)) <= 19 and luhn(digits(s))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15),
    ]
    return [(k, *m.span()) for k, p, good in kinds for m in re.finditer(p, text or "") if good(m[0])]


def firm(text):
    return [(s.kind, s.start, s.end) for s in find_spans(text) if s.firm]


def test_checksums():
    assert luhn("4111111111111111") and not luhn("4111111111111112")
    assert mod97("GB82WEST12345698765432") and not mod97("GB82WEST12345698765433")


def test_same_spans_as_plain_patterns():
    rng = random.Random(8)
    parts = ["a@b.co", "@", ".", "+1 (555) 010-9999", "4111 1111 1111 1111", "10.0.0.1", "300.1.1.1", "é", " ", "-", "0", "x.y@z-", "\n", "1.2.3.4.5"]
    for _ in range(4000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(12)))
        assert firm(text) == plainly(text), text
    assert firm(None) == firm("") == []
    assert len(firm("a" * 200_000 + "@" + "b@" * 1000)) == 0


def test_context_and_checksum_decide_loose_shapes():
    kinds = lambda text: [s.kind for s in find_spans(text)]
    assert kinds("IBAN GB82 WEST 1234 5698 7654 32") == ["account"] and kinds("IBAN GB82 WEST 1234 5698 7654 33") == []
    assert kinds("my SSN is 078-05-1120") == ["identity"] and kinds("part 078-05-1120") == []
    assert kinds("call 020 7946 0958") == ["national_phone"] and kinds("lot 020 7946 0958") == []
    assert redact("Call 020 7946 0958. Or call 020 7946 0959- now") == "Call <NATIONAL_PHONE>. Or call <NATIONAL_PHONE>- now"
    assert kinds("call 020 7946 0958.5") == kinds("call 020 7946 0958-5") == []


def test_redaction(spark):
    assert redact("to é@ a.b@c.de, 10.0.0.1!") == "to é@ <EMAIL>, <IP>!" and redact(None) is None
    docs = spark.createDataFrame([(None, "x@y.zz", "s"), (1, None, "s")], "doc_id long, text string, spans string")
    assert [tuple(r) for r in redact_personal_data(docs).collect()] == [(None, "<EMAIL>", "s"), (1, None, "s")]
    assert redact_personal_data(docs.limit(0)).count() == 0


def test_whole_documents(spark, sf_mid):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf_mid}/documents.parquet").collect()}
    for r in personal_data_digests(spark, sf_mid).collect():
        spans = plainly(texts[r.doc_id])
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(s[0] == k for s in spans) for k in ("email", "ip", "card", "phone")]
        assert r.base_sha256 == hashlib.sha256(",".join("%s:%d:%d" % s for s in spans).encode()).hexdigest()
        assert r.spans.startswith(",".join("%s:%d:%d" % s for s in spans))
