"""ARC to WARC conversion.  The archives here are made up for the tests."""

import gzip

import pytest
from pyspark.sql import functions as F

from revtally.llm import archives

V1 = "URL IP-address Archive-date Content-type Archive-length"
V2 = "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length"


def arc(version, names, records):
    head = f"{version} 0 Test\n{names}\n".encode()
    out = [b"filedesc://t.arc 0.0.0.0 20010101000000 text/plain %d\n" % len(head) + head]
    more = " 200 - - 0 t.arc" if version == 2 else ""
    for url, date, body in records:
        out.append(f"{url} 192.0.2.7 {date} text/html{more} {len(body)}\n".encode() + body)
    return b"\n".join(out) + b"\n"


HTTP = b"HTTP/1.0 200 OK\r\nA: b\r\n\r\n"
BODIES = [b"<p>same</p>", b"WARC/1.0\r\n\r\nWARC-Type: x\r\n\r\n", b"", b"\xff\x00\n\nhttp://x 1 2 3 4\n", "é\n".encode()]


@pytest.mark.parametrize("least", [0, 5])
def test_round_trip(spark, scratch, tmp_path, least):
    one = [(f"http://a/{i} b", f"2001010100000{9 - i}", HTTP + b) for i, b in enumerate(BODIES)]
    two = [(f"http://c/{i}", f"2002010100000{i}", HTTP + b) for i, b in enumerate(BODIES[:3] + BODIES[:1])] + [("dns:x", "20030101000000", b"no http")]
    (tmp_path / "one.arc").write_bytes(arc(1, V1, one))
    (tmp_path / "two.arc.gz").write_bytes(gzip.compress(arc(2, V2, two)))
    archives.convert(spark, str(tmp_path), f"{scratch}/warc", least)
    records = archives.read_warc(spark, f"{scratch}/warc").collect()
    got = {r.url: r for r in records if r.type != "warcinfo"}
    assert len(records) == len(got) + 2
    assert got.keys() == {u for u, _, _ in one + two}
    first = {}
    for url, date, body in sorted(one + two, key=lambda r: r[1]):
        payload, r = body.removeprefix(HTTP), got[url]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), archives.payload_digest(payload))
        assert r.time.replace("-", "").replace(":", "").replace("T", "") == date + "Z"
        if payload in first and len(payload) >= least:
            assert (r.type, r.refers_to, bytes(r.payload)) == ("revisit", first[payload], b"")
        else:
            kind = "response" if body.startswith(HTTP) else "resource"
            assert (r.type, r.refers_to, bytes(r.payload)) == (kind, None, payload)
            first.setdefault(payload, r.id)


@pytest.mark.parametrize("bad", [b"http://x 192.0.2.7 2001 text/html 5", b"nonsense", b"http://x 192.0.2.7 20011301000000 text/html 5"])
def test_unreadable_header_loses_its_own_record_only(spark, scratch, tmp_path, bad):
    whole = arc(1, V1, [(f"http://a/{i}", "20010101000000", HTTP + b"%d" % i) for i in range(3)])
    header = b"http://a/1 192.0.2.7 20010101000000 text/html %d" % (len(HTTP) + 1)
    (tmp_path / "one.arc").write_bytes(whole.replace(header, bad))
    archives.convert(spark, str(tmp_path), f"{scratch}/warc")
    got = archives.read_warc(spark, f"{scratch}/warc").collect()
    assert sorted(r.url for r in got if r.type == "response") == ["http://a/0", "http://a/2"]
    (info,) = [bytes(r.payload).decode() for r in got if r.type == "warcinfo"]
    assert info == f"description: converted from one.arc\r\nunreadable-header: {bad.decode()}\r\n"


def test_order_of_equal_payloads_and_file_size(spark, scratch, tmp_path):
    (tmp_path / "one.arc").write_bytes(arc(1, V1, [(f"http://a/{i}", f"2001010100000{i}", HTTP + b"same") for i in range(9)]))
    archives.convert(spark, str(tmp_path), f"{scratch}/warc", order=-F.regexp_extract("url", r"(\d)$", 1).cast("int"), records_per_file=4)
    records = archives.read_warc(spark, f"{scratch}/warc").where("type != 'warcinfo'").cache()
    got = archives.with_referred(records, "url").collect()
    assert sorted((r.url, r.refers_to) for r in got) == [(f"http://a/{i}", "http://a/8" if i < 8 else None) for i in range(9)]
    assert spark.read.format("binaryFile").load(f"{scratch}/warc").count() == 3


def test_empty_archives(spark, scratch, tmp_path):
    (tmp_path / "none.arc").write_bytes(arc(1, V1, []))
    (tmp_path / "nothing.arc").write_bytes(b"\n")
    archives.convert(spark, str(tmp_path), f"{scratch}/warc")
    assert [r.type for r in archives.read_warc(spark, f"{scratch}/warc").collect()] == ["warcinfo"] * 2
