"""Write web pages as WARC archives that store each payload once, and read
such archives back.

Narrow headers are shuffled by payload digest to find, for each payload, the
record that keeps it; all other records with that payload become ``revisit``
records that refer to it.  Archives are written and committed by Spark, so a
lost executor only repeats its own files.
"""

from __future__ import annotations

import gzip
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_CRLF = "\r\n"
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD = "record_type string, record_id string, target_uri string, refers_to string, payload_digest string, payload_bytes long, payload binary"


def base32_digest(sha1_hex: Column) -> Column:
    """The base32 form of a SHA-1 digest: 5 hex digits make 4 base32 digits."""
    parts = [F.lpad(F.conv(F.substring(sha1_hex, at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Records whose payload another record keeps: (page_id, digest, keeper).

    ``pages`` has page_id and payload.  The largest page_id of each payload of
    at least ``least_bytes`` bytes keeps it.  Rows that repeat the keeper's id
    keep their payload too; rows without an id never keep one that a row with
    an id has.
    """
    heads = pages.where(F.octet_length("payload") >= least_bytes).select("page_id", F.sha1("payload").alias("sha1"))
    keepers = (
        heads.groupBy("sha1")
        .agg(F.max("page_id").alias("keeper"), F.count("*").alias("copies"))
        .where("copies > 1 and keeper is not null")
        .select(base32_digest(F.col("sha1")).alias("digest"), "keeper")
    )
    return (
        heads.select("page_id", base32_digest(F.col("sha1")).alias("digest"))
        .join(keepers, "digest")
        .where(~F.col("page_id").eqNullSafe(F.col("keeper")))
        .distinct()
    )


def _header(name: str, value: Column) -> Column:
    """A header line, left out where the value is null; line breaks inside a
    value cannot start a header of their own."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), F.regexp_replace(value, r"[\r\n]+", " "), F.lit(_CRLF)), F.lit(""))


def write_warc(pages: DataFrame, path: str, page_id: str = "page_id", url: str = "url", html: str = "html", least_bytes: int = 0, records_per_file: int = 20_000) -> None:
    """Write one record per row to gzipped archives under ``path``.

    A null html is an empty payload; a null url has no target header.  Equal
    payloads of at least ``least_bytes`` bytes are stored once, by the record
    with the largest id, and the others refer to it.  ``records_per_file``
    keeps single archives small enough to be read by one task.
    """
    pages = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"), F.coalesce(F.col(html), F.lit("")).alias("payload"))
    found = revisits(pages, least_bytes).select(F.col("page_id").alias("at"), F.col("digest").alias("same"), "keeper")
    pages = pages.withColumn("digest", base32_digest(F.sha1("payload")))
    records = pages.join(found, F.col("page_id").eqNullSafe(F.col("at")) & (F.col("digest") == F.col("same")), "left")

    again = F.col("keeper").isNotNull()
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{_CRLF}Content-Type: text/html; charset=UTF-8{_CRLF}Content-Length: "),
        F.octet_length("payload").cast("string"),
        F.lit(_CRLF * 2),
    )
    block = F.concat(http, F.when(again, "").otherwise(F.col("payload")))
    text = F.concat(
        F.lit(f"WARC/1.1{_CRLF}"),
        _header("WARC-Type", F.when(again, "revisit").otherwise("response")),
        _header("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">"))),
        _header("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        _header("WARC-Target-URI", F.col("url")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        _header("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("keeper").cast("string"), F.lit(">"))),
        _header("WARC-Profile", F.when(again, _SAME_PAYLOAD)),
        F.lit(f"Content-Type: application/http; msgtype=response{_CRLF}Content-Length: "),
        F.octet_length(block).cast("string"),
        F.lit(_CRLF * 2),
        block,
    )
    # A record ends with two line breaks, which the text writer puts after each row.
    (
        records.select(text.alias("value"))
        .write.option("lineSep", _CRLF * 2)
        .option("compression", "gzip")
        .option("maxRecordsPerFile", records_per_file)
        .text(path)
    )


def _headers(data: bytes, at: int) -> tuple[dict[str, str], int]:
    """The header lines from ``at`` on, and where what follows them begins."""
    end = data.index(b"\r\n\r\n", at)
    lines = data[at:end].decode().split(_CRLF)[1:]
    return {name.lower(): value for name, _, value in (line.partition(": ") for line in lines)}, end + 4


def parse_warc(data: bytes) -> Iterator[dict]:
    """Records of one uncompressed archive, split by their declared lengths."""
    at = 0
    while at < len(data):
        warc, begin = _headers(data, at)
        end = begin + int(warc["content-length"])
        http, body = _headers(data, begin)
        yield {
            "record_type": warc["warc-type"],
            "record_id": warc["warc-record-id"],
            "target_uri": warc.get("warc-target-uri"),
            "refers_to": warc.get("warc-refers-to"),
            "payload_digest": warc["warc-payload-digest"].removeprefix("sha1:"),
            "payload_bytes": int(http["content-length"]),
            "payload": data[body:end] if warc["warc-type"] != "revisit" else None,
        }
        at = end + 4


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """All records of the archives under ``path``.  Revisits have a null
    payload; their digest and length are those of the payload they refer to."""
    schema = pa.schema(
        [(n, pa.string()) for n in ("record_type", "record_id", "target_uri", "refers_to", "payload_digest")]
        + [("payload_bytes", pa.int64()), ("payload", pa.binary())]
    )

    def records(batches):
        for batch in batches:
            for content in batch.column(0):
                some: list[dict] = []
                for record in parse_warc(gzip.decompress(content.as_py())):
                    some.append(record)
                    if len(some) == 500:
                        yield pa.RecordBatch.from_pylist(some, schema)
                        some = []
                yield pa.RecordBatch.from_pylist(some, schema)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(records, _RECORD)


def page_of(record_id: Column) -> Column:
    """The page id inside a record id; null where the page had none."""
    return F.regexp_extract(record_id, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
