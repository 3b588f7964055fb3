import gzip
import hashlib
from base64 import b32encode

from pyspark.sql import functions as F

from cinelink.llm.warc import read_captures, write_archives

SCHEMA = "page_id long, url string, html string, payload string"


def sha1(html):
    return b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def archived(spark, scratch, rows, **options):
    write_archives(spark.createDataFrame([(*r, "x") for r in rows], SCHEMA), f"{scratch}/archive", **options)
    return read_captures(spark, f"{scratch}/archive")


def test_pages_survive_a_round_trip(spark, scratch):
    odd = "é\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n"
    rows = [(1, "http://a/x y", "<p>one</p>"), (2, None, odd), (3, "http://b/\r\nX: 1", None), (4, "http://c", ""), (5, "http://d", odd), (-7, "http://e", odd), (8, "http://f", "x" * 3_000_000)]
    got = {int(r.metadata.fields["page-id"]): r for r in archived(spark, scratch, rows).collect()}
    first = {}
    for i, _, html in sorted(rows):
        first.setdefault(html or "", i)
    assert len(got) == len(rows)
    for i, url, html in rows:
        response, keep = got[i].response, first[html or ""]
        assert (response.payload_bytes, response.payload_digest) == (len((html or "").encode()), sha1(html))
        assert response.type == ("response" if i == keep else "revisit")
        assert response.refers_to == (None if i == keep else f"<urn:page:{keep}>")
        assert response.payload == ((html or "").encode() if i == keep else None)
        assert got[i].request.type == "request" and got[i].request.uri == (url and url.replace(" ", "%20").replace("\r", "%20").replace("\n", "%20"))


def test_small_payloads_are_never_revisits(spark, scratch):
    rows = [(1, "u", "abc"), (2, "u", "abc"), (3, "u", "abcd"), (4, "u", "abcd")]
    types = {r.response.record_id: r.response.type for r in archived(spark, scratch, rows, min_revisit_bytes=4).collect()}
    assert types == {"<urn:page:1>": "response", "<urn:page:2>": "response", "<urn:page:3>": "response", "<urn:page:4>": "revisit"}


def test_empty_null_and_repeated_rows(spark, scratch):
    assert archived(spark, f"{scratch}/none", []).count() == 0
    assert archived(spark, f"{scratch}/odd", [(None, None, None), (1, "u", "a"), (1, "u", "a")]).count() == 3


def test_foreign_archives_with_a_member_per_record(spark, scratch):
    # Made-up records, as another program might write them: no request, and a header line that goes on.
    record = b"WARC/1.0\r\nwarc-type: response\r\nWARC-Record-ID: <urn:x:1>\r\nX-Long: a\r\n b\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    info = b"WARC/1.0\r\nWARC-Type: warcinfo\r\nWARC-Record-ID: <urn:x:0>\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
    with open(f"{scratch}/crawl.warc.gz", "wb") as file:
        file.write(gzip.compress(info) + gzip.compress(record))
    rows = read_captures(spark, scratch).select("response.payload", F.col("request").isNull().alias("alone")).collect()
    assert [(bytes(r.payload), r.alone) for r in rows] == [(b"hello", True)]
