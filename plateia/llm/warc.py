"""Content-addressed web archive.

An archive is two Parquet tables.  ``payloads`` stores the bytes of each
distinct payload once, under their SHA-256 digest.  ``headers`` stores the exact
header text of every record with the digest it points to.  Joining the two on
the digest gives back the original WARC records, byte for byte.  Of the records
with one payload, the page with the largest id is written as ``response``; the
others are ``revisit`` records that refer to it.

Defined cases: a missing payload counts as empty; a missing URL gives an empty
target; line breaks in a URL are percent-encoded, so that they cannot start a
new header line.  Rows that repeat the id of the response are responses too.
An empty table gives an empty archive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
#: Pages carry no capture time; records are dated with this one unless told otherwise.
UNDATED = "1970-01-01T00:00:00Z"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32_sha1(payload: Column) -> Column:
    """SHA-1 of the bytes in upper-case base32: eight groups of 20 bits, four characters each."""
    digest = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(digest, start, 5), 16, 32), 4, "0") for start in range(1, 41, 5)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archive(pages: DataFrame, path: str, revisit_from: int = 0, captured_at: str = UNDATED) -> None:
    """Archive ``pages`` (page_id, url, html) below ``path``.

    Payloads smaller than ``revisit_from`` bytes are always responses.
    """
    body = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    records = pages.select("page_id", "url", body.alias("payload")).withColumn("address", F.sha2("payload", 256))
    # Equal payloads meet in the map-side step already: a payload with many copies is sent once per task.
    (records.groupBy("address").agg(F.first("payload").alias("payload"), F.max("page_id").alias("newest"))
            .write.option("compression", "zstd").parquet(f"{path}/payloads"))

    stored = (pages.sparkSession.read.parquet(f"{path}/payloads")
              .select("address", "newest", F.octet_length("payload").alias("size"),
                      base32_sha1(F.col("payload")).alias("sha1")))
    response = F.col("page_id").eqNullSafe(F.col("newest")) | (F.col("size") < revisit_from)
    target = F.replace(F.replace(F.coalesce("url", F.lit("")), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    block_size = F.lit(len(HTTP_HEADER)) + F.when(response, F.col("size")).otherwise(0)
    header = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(response, "response").otherwise("revisit"),
        F.lit("\r\nWARC-Record-ID: "), record_uri(F.col("page_id")),
        F.lit("\r\nWARC-Target-URI: "), target,
        F.lit(f"\r\nWARC-Date: {captured_at}\r\nWARC-Payload-Digest: sha1:"), F.col("sha1"),
        F.when(~response, F.concat(F.lit(f"\r\nWARC-Profile: {PROFILE}\r\nWARC-Refers-To: "), record_uri(F.col("newest"))))
         .otherwise(""),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "), block_size.cast("string"),
        F.lit("\r\n\r\n" + HTTP_HEADER))
    (records.select("page_id", "url", "address").join(stored, "address")
            .select("address", header.alias("header"))
            .write.option("compression", "zstd").parquet(f"{path}/headers"))


def record_uri(page_id: Column) -> Column:
    """The record id of a page; a page without an id has an empty one."""
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))


def header_field(name: str) -> Column:
    """Value of a header line, or null if the record has none."""
    value = F.regexp_extract("header", rf"\r\n{name}: ([^\r]*)\r\n", 1)
    return F.when(F.contains("header", F.lit(f"\r\n{name}: ")), value)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Whole WARC records: ``header``, ``payload`` and ``record``, the bytes as a WARC file holds them.

    Revisits carry the payload they refer to in ``payload``, not in ``record``.
    """
    payloads = spark.read.parquet(f"{path}/payloads").select("address", "payload")
    held = F.when(header_field("WARC-Type") == "response", F.col("payload")).otherwise(F.lit(b""))
    end = F.lit(b"\r\n\r\n")
    return (spark.read.parquet(f"{path}/headers").join(payloads, "address")
                 .select("header", "payload", F.concat(F.encode("header", "UTF-8"), held, end).alias("record")))


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """One row per record, from its header and its stored payload.

    Returns ``page_id, payload_bytes, payload_digest, record_type, refers_to,
    verified``.  Size and digest are taken anew from the stored bytes, once per
    payload; ``verified`` tells whether these match their address and the header.
    """
    payloads = spark.read.parquet(f"{path}/payloads").select(
        "address", F.octet_length("payload").cast("bigint").alias("payload_bytes"),
        base32_sha1(F.col("payload")).alias("payload_digest"),
        (F.sha2("payload", 256) == F.col("address")).alias("intact"))
    page = lambda name: F.try_element_at(F.split(header_field(name), "[:>]"), F.lit(3))
    return (spark.read.parquet(f"{path}/headers").join(payloads, "address")
                 .select(F.nullif(page("WARC-Record-ID"), F.lit("")).cast("bigint").alias("page_id"),
                         "payload_bytes", "payload_digest", header_field("WARC-Type").alias("record_type"),
                         page("WARC-Refers-To").cast("bigint").alias("refers_to"),
                         (F.col("intact") & (header_field("WARC-Payload-Digest")
                                             == F.concat(F.lit("sha1:"), "payload_digest"))).alias("verified")))


def export_warc(spark: SparkSession, path: str, out: str) -> None:
    """Write the records as gzip-compressed WARC files, one per task."""
    records = read_records(spark, path).select(F.expr("substring(record, 1, octet_length(record) - 4)").cast("string"))
    records.write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(out)
