"""Write web pages as WARC archives, and read archives back as one row per capture."""

from __future__ import annotations

import gzip
import hashlib
import io
import re
from base64 import b32encode
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
END = "\r\n"


def base32_sha1(text: Column) -> Column:
    """The SHA-1 of a text in base 32, the usual form of payload digests."""
    digest = F.sha1(text.cast("binary"))

    def letters(part: Column) -> Column:  # 5 hexadecimal digits are 4 letters
        number = F.conv(F.substr(digest, part * 5 + 1, F.lit(5)), 16, 10).cast("int")
        return F.concat(*(F.substr(F.lit(BASE32), F.shiftright(number, shift).bitwiseAND(31) + 1, F.lit(1)) for shift in (15, 10, 5, 0)))

    return F.array_join(F.transform(F.sequence(F.lit(0), F.lit(7)), letters), "")


def _record(kind: str, record_id: Column, headers: dict[str, Column | str], block: Column | str) -> Column:
    """One record without its closing blank line; headers that are null are left out."""
    block = block if isinstance(block, Column) else F.lit(block)
    lines = {"WARC-Type": kind, "WARC-Record-ID": record_id, **headers, "Content-Length": F.octet_length(block).cast("string")}
    text = [F.concat(F.lit(f"{name}: "), value if isinstance(value, Column) else F.lit(value)) for name, value in lines.items()]
    return F.concat(F.concat_ws(END, F.lit("WARC/1.1"), *text), F.lit(END + END), block)


def write_archives(
    pages: DataFrame, path: str, id_column: str = "page_id", url_column: str = "url", html_column: str = "html",
    min_revisit_bytes: int = 0, date: str = "2024-01-01T00:00:00Z",
) -> None:
    """Write pages as gzipped WARC files: a request, a response or revisit, and a metadata record for each.

    Of pages with equal payloads of at least ``min_revisit_bytes``, the one with the smallest id is
    written as a response and the others as revisits of it, without their payload. Null html is an
    empty payload, a null url is left out. ``path`` must be new; ``{path}-repeats`` receives the
    pairs of page and first page with the same payload, which are joined to the pages by their real size.
    """
    spark = pages.sparkSession
    payload = F.coalesce(F.col(html_column), F.lit(""))
    rows = pages.select(F.col(id_column).cast("string").alias("id"), F.col(id_column).alias("order"), F.col(url_column).alias("url"), payload.alias("payload"))
    digests = rows.where(F.octet_length("payload") >= min_revisit_bytes).select("order", "id", F.sha1(F.col("payload").cast("binary")).alias("digest"))
    first = digests.groupBy("digest").agg(F.min_by("id", "order").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n").hint("rebalance")
    digests.join(first, "digest").where("id != first_id").select("id", "first_id").distinct().write.parquet(f"{path}-repeats")
    rows = rows.join(spark.read.parquet(f"{path}-repeats"), "id", "left")

    name = lambda page, part="": F.concat(F.lit("<urn:page:"), F.coalesce(page, F.lit("")), F.lit(f"{part}>"))
    uri = F.regexp_replace("url", "[\\x00-\\x20\\x7f]", "%20")
    own, common = name(F.col("id")), {"WARC-Date": date, "WARC-Target-URI": uri}
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}Content-Length: "), F.octet_length("payload").cast("string"), F.lit(END + END))
    digest = {"Content-Type": "application/http; msgtype=response", "WARC-Payload-Digest": F.concat(F.lit("sha1:"), base32_sha1(F.col("payload")))}
    profile = {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", "WARC-Refers-To": name(F.col("first_id"))}
    capture = F.when(F.col("first_id").isNull(), _record("response", own, common | digest, F.concat(http, "payload"))).otherwise(
        _record("revisit", own, common | digest | profile, http)
    )
    asked = F.concat(F.lit("GET "), F.coalesce(uri, F.lit("/")), F.lit(f" HTTP/1.1{END}{END}"))
    request = _record("request", name(F.col("id"), ":request"), common | {"WARC-Concurrent-To": own, "Content-Type": "application/http; msgtype=request"}, asked)
    facts = F.concat(F.lit("page-id: "), F.coalesce("id", F.lit("")), F.lit(END))
    metadata = _record("metadata", name(F.col("id"), ":metadata"), common | {"WARC-Concurrent-To": own, "Content-Type": "application/warc-fields"}, facts)
    rows.select(F.explode(F.array(request, capture, metadata)).alias("value")).write.option("lineSep", END + END).option("compression", "gzip").text(path)


def _fields(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in re.sub(r"\r?\n[ \t]+", " ", lines.decode("utf-8", "replace")).splitlines())
    return {name.strip().lower(): value.strip() for name, colon, value in pairs if colon}


def parse_records(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """The header fields, with names in lower case, and the block of each record of an uncompressed archive."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        head = []
        while (line := stream.readline()).strip():
            head.append(line)
        fields = _fields(b"".join(head))
        yield fields, stream.read(int(fields.get("content-length", 0)))


RECORD = pa.schema([
    ("capture", pa.string()), ("type", pa.string()), ("record_id", pa.string()), ("uri", pa.string()), ("date", pa.string()),
    ("refers_to", pa.string()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary()), ("fields", pa.map_(pa.string(), pa.string())),
])


def _row(fields: dict[str, str], block: bytes, with_payload: bool) -> tuple:
    kind, own = fields.get("warc-type"), fields.get("warc-record-id")
    http, payload = {}, block
    if fields.get("content-type", "").startswith("application/http"):
        head, _, payload = block.partition(b"\r\n\r\n")
        http = _fields(head)
    digest, size = b32encode(hashlib.sha1(payload).digest()).decode(), len(payload)
    if kind == "revisit":  # the record stands for a payload that it does not hold
        digest, size, payload = fields.get("warc-payload-digest", "").rpartition(":")[2] or None, int(http.get("content-length", 0)), None
    facts = _fields(block) if kind == "metadata" else http
    return (
        fields.get("warc-concurrent-to", own), kind, own, fields.get("warc-target-uri"), fields.get("warc-date"), fields.get("warc-refers-to"),
        digest, size, payload if with_payload else None, list(facts.items()),
    )


def _parse(with_payload: bool, size: int = 8 << 20) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch_of = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), RECORD)], schema=RECORD)
        for batch in batches:
            for content in batch.column(0):
                raw = io.BytesIO(content.as_buffer())
                stream = io.BufferedReader(gzip.GzipFile(fileobj=raw)) if raw.getbuffer()[:2] == b"\x1f\x8b" else raw
                rows, held = [], 0
                for fields, block in parse_records(stream):
                    rows.append(_row(fields, block, with_payload))
                    held += len(block) if with_payload else 500
                    if held > size:
                        yield batch_of(rows)
                        rows, held = [], 0
                if rows:
                    yield batch_of(rows)

    return run


def read_captures(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """Assemble archives into a nested row per capture: ``response``, ``request`` and ``metadata``.

    Requests and metadata name the response or revisit that they belong to as concurrent to them;
    those records meet by that identifier in one shuffle. Each part has the record's type, id, uri,
    date, header ``fields`` of its HTTP message or metadata, and payload with its size and SHA-1 digest;
    a revisit has those of the payload it refers to, and no payload. A missing part is null; repeated
    requests or metadata of one capture count once, repeated responses give a row each. Files may be
    gzipped, as a whole or record by record, and are read whole by one task each.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "[!_.]*").load(path).select("content")
    schema = "capture string, type string, record_id string, uri string, date string, refers_to string, payload_digest string, payload_bytes long, payload binary, fields map<string,string>"
    records = files.mapInArrow(_parse(with_payload), schema)
    record = F.struct(*[c for c in records.columns if c != "capture"])
    of = lambda *kinds: F.when(F.col("type").isin(*kinds), record)
    return (
        records.where(F.col("type").isin("request", "response", "revisit", "metadata"))
        .groupBy("capture")
        .agg(F.collect_list(of("response", "revisit")).alias("responses"), F.first(of("request"), True).alias("request"), F.first(of("metadata"), True).alias("metadata"))
        .select("capture", F.explode_outer("responses").alias("response"), "request", "metadata")
    )
