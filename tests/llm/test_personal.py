"""Personal data found in texts.  All addresses and numbers here are made up for the tests."""

import hashlib
import random
import re

from revtally.llm import personal

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(digits[::-1])) % 10 == 0


def base_spans(text):
    out = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            good = {
                "email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")),
                "card": 16 <= len(digits) <= 19 and luhn(digits), "phone": 8 <= len(digits) <= 15,
            }
            if good[kind]:
                out.append(f"{kind}:{m.start()}:{m.end()}")
    return out


def _texts():
    rng = random.Random(6)
    parts = [
        "a.b@c.de", "x@y", "a@b.com_x@d.com", "a@b.c.@e.fr", "é@x.org", "1.2.3.4", "1.2.3.4.5.6.7.8", "256.1.1.1", "0255.1.1.001",
        "4111 1111 1111 1111", "4111-1111-1111-1112", "4111  1111", "+1 (602) 555-9039", "+49 30 123 456 78.", "+1", "+12-",
        "+1 2 3 4 5 6 7 8 9 0 1 2 3 4 5 6", "\U0001f600", "word", "\n", " ", "-", "3", "12", "..", "@", "%+", "4111111111111111",
    ]
    mixed = ["".join(rng.choice(parts) + rng.choice(["", " ", ", "]) for _ in range(rng.randint(1, 12))) for _ in range(150)]
    return [None, "", *parts, *mixed, "7" * 60_000, "a" * 60_000, "9-" * 30_000 + "1", "u@h.org " * 300]


def test_base_spans_match_plain_patterns(spark, scratch):
    texts = _texts()
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    for r in personal.personal_data(spark, scratch).collect():
        want = base_spans(texts[r.doc_id])
        assert r.base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest(), texts[r.doc_id]
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(x.startswith(k) for x in want) for k in PLAIN]
        assert set(want) <= set(filter(None, r.spans.split(",")))


def test_masking_adds_likely_spans_and_keeps_clean_texts(spark):
    texts = [f"Mail me: user{i}@host{i}.com or call +1 (602) 555-{1000 + i}." for i in range(60)]
    texts += ["Please call 602-555-9039 now.", "Clean 12 text", None, "", "Contact: jo (at) example (dot) org"]
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    masked = personal.mask_personal_data(docs)
    assert masked.columns == docs.columns
    got = {r.doc_id: r.text for r in masked.collect()}
    assert got[0] == "Mail me: <EMAIL> or call <PHONE>."
    assert [got[i] for i in range(60, 65)] == ["Please call <PHONE> now.", "Clean 12 text", None, "", "Contact: <EMAIL>"]
    assert personal.mask_personal_data(docs.limit(0)).count() == 0


def test_addresses_and_phones_of_other_countries(spark):
    usual = [f"Mail me: user{i}@host{i}.com or call +1 (602) 555-{1000 + i}." for i in range(60)]
    masked = {
        "jo (at) firma (dot) pl": "<EMAIL>", "jo [at] firma [dot] co [dot] jp": "<EMAIL>", "jo (at) firma (dot) berlin": "<EMAIL>",
        "Tel. 030 123456 78": "Tel. <PHONE>", "Téléphone : 01 23 45 67 89.": "Téléphone : <PHONE>.", "mobile: (11) 91234-5678": "mobile: <PHONE>",
        "phone 020 7946 0958": "phone <PHONE>", "fax 0171/1234567": "fax <PHONE>",
    }
    plain = [
        "We met at noon.Then we left", "look at this.It was", "Call on 2024-05-12 or 12.05.2024", "Call 10.30 - 14.00", "hotel 12345 678",
        "phone order 12345678", "They sold 01 23 45 67 89 units",
    ]
    wanted = masked | {t: t for t in plain}
    docs = spark.createDataFrame(list(enumerate([*wanted, *usual])), "doc_id long, text string")
    got = {r.doc_id: r.text for r in personal.mask_personal_data(docs).collect()}
    assert [got[i] for i in range(len(wanted))] == list(wanted.values())


def test_masking_a_text_with_many_spans(spark):
    line = "\U0001f600 write to jo{0}@host.org, then call +1 (602) 555-{0}. "
    text, masked = "".join(line.format(i) for i in range(1000, 1400)), "\U0001f600 write to <EMAIL>, then call <PHONE>. " * 400
    docs = spark.createDataFrame([(1, text), (2, "x" * 2047 + " a@b.org"), (3, "a@b.org" + " x" * 2000)], "doc_id long, text string")
    got = {r.doc_id: r.text for r in personal.mask_personal_data(docs).collect()}
    assert got == {1: masked, 2: "x" * 2047 + " <EMAIL>", 3: "<EMAIL>" + " x" * 2000}
