"""Archives: an exact round trip of invented pages, and hand-written records."""

from __future__ import annotations

import hashlib

from pixellog.llm.warc import RECORD_END, assemble_captures, parse_records, read_records, write_archives

SCHEMA = "page_id long, url string, html string, digest string"
LONG = "<p>a page about the archive format</p>" * 5
# Made up for the test: a payload that looks like the start of further records.
TRICKY = f"text{RECORD_END}WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3{RECORD_END}abc{RECORD_END}WARC/1.0 é"


def captures(spark, rows, folder):
    write_archives(spark.createDataFrame(rows, SCHEMA), f"{folder}/archives")
    return assemble_captures(read_records(spark, f"{folder}/archives")).collect()


def test_round_trip(spark, out_dir):
    rows = [
        (5, "http://a/5", LONG, "x"), (3, "http://a/3", LONG, None), (9, "http://a/9", LONG, "x"),
        (1, "http://a/1", "short", "x"), (2, "http://a/2", "short", "x"),
        (4, None, None, "x"), (6, "http://a/6\r\nX: y", TRICKY, "x"), (None, "http://a/0", LONG, "x"), (7, "u", "", "x"),
    ]
    got = {row["metadata"]: row for row in captures(spark, rows, out_dir)}
    assert len(got) == len(rows)
    for page_id, _, html, _ in rows:
        row = got[f"page_id: {'' if page_id is None else page_id}"]
        response, payload = row["response"], (html or "").encode()
        assert response["digest"] == hashlib.sha256(payload).hexdigest()
        assert response["payload_bytes"] == len(payload)
        assert row["request"] == ""
        if html == LONG and page_id != 3:
            assert response["record_type"] == "revisit"
            assert response["refers_to"] == got["page_id: 3"]["capture_id"]
        else:
            assert (response["record_type"], response["payload"], response["refers_to"]) == ("response", html or "", None)


def test_repeated_smallest_id_is_stored_once(spark, out_dir):
    got = captures(spark, [(1, "u", LONG, "x")] * 3, out_dir)
    assert sorted(row["response"]["record_type"] for row in got) == ["response", "revisit", "revisit"]


def test_no_pages(spark, out_dir):
    assert captures(spark, [], out_dir) == []


def test_records_of_other_writers():
    # Made up for the test: version 1.0, other field order and case, no page fields.
    first = b"WARC/1.0\r\ncontent-length: 4\r\nwarc-type: warcinfo\r\n\r\nabcd"
    second = b"0\r\nWARC-Type: resource\r\nWARC-Record-ID: <r>\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
    assert [(r[0], r[1], r[-1]) for r in parse_records(iter([first, second]))] == [("warcinfo", None, "abcd"), ("resource", "<r>", "hi")]
