"""Write web pages as WARC archives and assemble captures from archives.

An archive is a run of records: a header, an empty line and a payload. Each
page becomes three records that name each other: the request, the response (or
a revisit, when another page already has the same payload) and metadata.

Archives are written and read with Spark's text format, so they can live in any
store that Spark reaches. Records end with two line breaks, which is what the
writer puts after each row. The reader splits at a record's first line and then
goes by the declared length, since a payload may hold such a line itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pixellog.session import ship_package

BREAK = "\r\n"
RECORD_END = BREAK * 2
# Both versions of the format in use, 1.0 and 1.1, begin a record like this.
RECORD_START = "WARC/1."
# Shorter payloads are stored anew: a revisit record would save nothing.
REVISIT_BYTES = 100
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_SCHEMA = "record_type string, record_id string, concurrent_to string, refers_to string, url string, digest string, payload_bytes long, payload string"


def header(*fields: tuple[str, Column | str]) -> Column:
    """Header lines; a field whose value is null is left out."""
    lines = [F.concat(F.lit(f"{name}: "), F.lit(value) if isinstance(value, str) else value) for name, value in fields]
    return F.concat_ws(BREAK, *lines)


def record(block: Column, *fields: tuple[str, Column | str]) -> Column:
    """A whole record without the line breaks that follow it."""
    length = F.octet_length(block).cast("string")
    return F.concat(F.lit(f"WARC/1.1{BREAK}"), header(*fields, ("Content-Length", length)), F.lit(RECORD_END), block)


def one_line(value: Column) -> Column:
    return F.regexp_replace(value, r"[\r\n]+", " ")


def write_archives(pages: DataFrame, path: str, captured: str = "2024-01-01T00:00:00Z") -> None:
    """Write ``page_id, url, html`` as gzip archives into the new folder ``path``.

    Among pages with an equal payload of at least ``REVISIT_BYTES`` bytes the one
    with the smallest ``page_id`` is stored; the others become revisit records
    that refer to it. If that id repeats, one of its rows is stored. Null html
    is an empty payload; null ids come last. ``pages`` must be a stored table,
    read alike each time.
    """
    numbered = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumns(
        {"row": F.monotonically_increasing_id(), "digest": F.sha2("html", 256)}
    )
    order = F.struct(F.col("page_id").isNull().alias("last"), "page_id", "row")
    repeated = (
        numbered.where(F.octet_length("html") >= REVISIT_BYTES)
        .groupBy("digest")
        .agg(F.min(order).alias("first"), F.count("*").alias("n"))
        .where(F.col("n") > 1)
        .select("digest", F.col("first.page_id").alias("first_page"), F.col("first.row").alias("first_row"))
    )

    def record_id(kind: str, page: Column, row: Column) -> Column:
        name = F.concat_ws("/", F.lit(kind), F.coalesce(page.cast("string"), F.lit("none")), row.cast("string"))
        return F.concat(F.lit("<urn:page:"), name, F.lit(">"))

    page, row, html = F.col("page_id"), F.col("row"), F.col("html")
    revisit = F.col("first_row").isNotNull() & (F.col("first_row") != row)
    own = record_id("response", page, row)
    common = (("WARC-Target-URI", one_line(F.col("url"))), ("WARC-Date", captured))
    answer = F.concat(
        F.lit(f"HTTP/1.1 200 OK{BREAK}Content-Type: text/html; charset=utf-8{BREAK}Content-Length: "),
        F.octet_length(html).cast("string"),
        F.lit(RECORD_END),
    )
    request = F.concat(F.lit("GET "), F.coalesce(one_line(F.col("url")), F.lit("/")), F.lit(f" HTTP/1.1{RECORD_END}"))
    request_record = record(
        request, ("WARC-Type", "request"), ("WARC-Record-ID", record_id("request", page, row)), ("WARC-Concurrent-To", own), *common,
        ("Content-Type", "application/http; msgtype=request"),
    )
    stored = record(
        F.when(revisit, answer).otherwise(F.concat(answer, html)),
        ("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        ("WARC-Record-ID", own),
        *common,
        ("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        ("WARC-Profile", F.when(revisit, REVISIT_PROFILE)),
        ("WARC-Refers-To", F.when(revisit, record_id("response", F.col("first_page"), F.col("first_row")))),
        ("Content-Type", "application/http; msgtype=response"),
    )
    page_line = F.concat(F.lit("page_id: "), F.coalesce(page.cast("string"), F.lit("")))
    metadata = record(
        page_line, ("WARC-Type", "metadata"), ("WARC-Record-ID", record_id("metadata", page, row)), ("WARC-Concurrent-To", own), *common,
        ("Content-Type", "application/warc-fields"),
    )
    records = numbered.join(repeated, "digest", "left").select(F.explode(F.array(request_record, stored, metadata)).alias("value"))
    records.write.option("lineSep", RECORD_END).option("compression", "gzip").text(path)


def fields_of(lines: str) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines.split(BREAK))
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def parse_records(pieces: Iterator[bytes]) -> Iterator[tuple]:
    """Records from pieces of an archive that was split before each ``RECORD_START``."""
    separator = (RECORD_END + RECORD_START).encode()
    waiting = b""
    for piece in pieces:
        if waiting:
            piece = waiting + separator + piece
        head, found, block = piece.partition(RECORD_END.encode())
        fields = fields_of(head.decode("utf-8", "replace"))
        length = int(fields.get("content-length", 0))
        if found and len(block) < length:
            # The payload holds the start of a record; the rest follows.
            waiting = piece
            continue
        waiting = b""
        if "warc-type" in fields:
            block = block[:length]
            http: dict[str, str] = {}
            if fields.get("content-type", "").startswith("application/http"):
                http_head, _, block = block.partition(RECORD_END.encode())
                http = fields_of(http_head.decode("utf-8", "replace"))
            kind = fields["warc-type"]
            size = int(http.get("content-length", 0)) if kind == "revisit" else len(block)
            yield (
                kind, fields.get("warc-record-id"), fields.get("warc-concurrent-to"), fields.get("warc-refers-to"),
                fields.get("warc-target-uri"), fields.get("warc-payload-digest", "").rpartition(":")[2], size, block.decode("utf-8", "replace"),
            )


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """All records of the gzip archives in ``path``, one row each.

    One task streams each archive; memory holds single records. Payloads are
    read as UTF-8 text.
    """
    ship_package(spark)
    pieces = spark.read.option("lineSep", RECORD_END + RECORD_START).text(path)

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        values = (value for batch in batches for value in batch["value"])
        rows, size = [], 0
        for row in parse_records(bytes(value) for value in values):
            rows.append(row)
            size += len(row[-1])
            if size > 8_000_000 or len(rows) >= 10_000:
                yield pd.DataFrame(rows, columns=names)
                rows, size = [], 0
        yield pd.DataFrame(rows, columns=names)

    names = [field.split()[0] for field in RECORD_SCHEMA.split(", ")]
    return pieces.select(F.col("value").cast("binary").alias("value")).mapInPandas(parse, RECORD_SCHEMA)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row for each capture: ``capture_id, url, request, response, metadata``.

    Records belong together when one names the other as concurrent. A response
    has ``record_type``, ``refers_to``, ``digest``, ``payload_bytes`` and
    ``payload``; a revisit's payload is that of the response it refers to and is
    empty here. Missing parts are null; repeated records count once.
    """
    kind = F.col("record_type")

    def only(which: Column, name: str) -> Column:
        return F.max(F.when(which, F.col(name)))

    answer = kind.isin("response", "revisit")
    parts = records.groupBy(F.coalesce("concurrent_to", "record_id").alias("capture_id")).agg(
        F.max("url").alias("url"),
        only(kind == "request", "payload").alias("request"),
        only(kind == "metadata", "payload").alias("metadata"),
        *(only(answer, name).alias(name) for name in ("record_type", "refers_to", "digest", "payload_bytes", "payload")),
    )
    response = F.struct("record_type", "refers_to", "digest", "payload_bytes", "payload")
    return parts.select("capture_id", "url", "request", response.alias("response"), "metadata")
