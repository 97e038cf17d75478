"""Web archives: exact round trips, revisits of repeated payloads, and members that can be read alone."""

import gzip
import hashlib
import io

from tillflow.llm.warc import normalise_archives, read_archives, split_members, write_archives


def test_round_trip_of_odd_pages(spark, tmp_path):
    # Made-up pages; one imitates a record boundary.
    big, other = "é" * 600, "\r\n\r\nWARC/1.0\r\nContent-Length: 3\r\n\r\n" * 40
    rows = [(1, "http://a/1", big), (2, "http://a/2", big), (5, "u\r\nX: 1", big), (3, None, None), (4, "http://a/4", ""), (6, "x", "small"),
            (7, "x", "small"), (8, "x", other), (9, "x", "y" * 3_000_000), (None, "x", big), (6, "x", "small")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    write_archives(pages, f"{tmp_path}/a")
    assert normalise_archives(spark, f"{tmp_path}/a/streams", f"{tmp_path}/b")["records"] == len(rows)
    found = read_archives(spark, f"{tmp_path}/b").collect()
    assert len(found) == len(rows)
    kinds = {r["record_id"]: (r["record_type"], r["refers_to"]) for r in found}
    assert kinds["<urn:page:5>"] == ("response", None)
    assert kinds["<urn:page:1>"] == kinds["<urn:page:2>"] == kinds["<urn:page:null>"] == ("revisit", "<urn:page:5>")
    assert kinds["<urn:page:6>"][0] == kinds["<urn:page:7>"][0] == "response"
    for r in found:
        html = next((h or "").encode() for i, _, h in rows if r["record_id"] == f"<urn:page:{'null' if i is None else i}>")
        assert (r["payload_bytes"], r["payload_digest"]) == (len(html), hashlib.sha1(html).hexdigest())
        assert r["record_type"] == "revisit" or r["payload"] == html


def test_members_stand_alone():
    records = [f"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <{i}>\r\nContent-Length: {i}\r\n\r\n{'x' * i}\r\n\r\n".encode() for i in range(5)]
    out = io.BytesIO()
    index = list(split_members(io.BytesIO(gzip.compress(b"".join(records))), out))
    for (_, _, offset, length), record in zip(index, records, strict=True):
        assert gzip.decompress(out.getvalue()[offset: offset + length]) == record


def test_no_pages(spark, tmp_path):
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{tmp_path}/a")
    normalise_archives(spark, f"{tmp_path}/a/streams", f"{tmp_path}/b")
    assert read_archives(spark, f"{tmp_path}/b").count() == 0
