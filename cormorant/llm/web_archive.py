"""Content-addressed web archive: every payload is stored once under its digest, every record keeps its own header.

An archive is a folder with two Parquet tables. ``payloads`` holds the bytes of each distinct payload under its
SHA-256 address; ``headers`` holds the exact WARC header of each record and the address of its payload. A join
rebuilds the original records. Payload bytes are checked against their address when they are read.

Of records with equal payloads the one with the largest id is the response, and the others revisit it. A null
payload is an empty one. Records without an id revisit the largest id that has their payload; where there is none,
they are responses. Repeated rows give one record each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cormorant.session import output_path

_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_RECORD = "urn:page:"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def sha1_base32(payload: Column) -> Column:
    """SHA-1 of bytes in upper-case base 32, as WARC headers state it."""
    digest = F.sha1(payload)
    groups = [F.conv(F.substring(digest, 5 * i + 1, 5), 16, 10).cast("int") for i in range(8)]
    letters = [
        F.substr(F.lit(_BASE32), F.shiftright(group, shift).bitwiseAND(31) + 1, F.lit(1))
        for group in groups
        for shift in (15, 10, 5, 0)
    ]
    return F.concat(*letters)


def _lines(*lines: Column) -> Column:
    """Header lines; null ones are left out."""
    return F.concat(F.concat_ws("\r\n", *lines), F.lit("\r\n\r\n"))


def _line(name: str, value: Column) -> Column:
    return F.concat(F.lit(f"{name}: "), value)


def write_archive(
    pages: DataFrame,
    folder: str,
    page_id: str = "page_id",
    url: str = "url",
    payload: str = "html",
    date: str = "1970-01-01T00:00:00Z",
    least_revisit_bytes: int = 0,
) -> None:
    """Write one WARC record per page into a new archive folder.

    Payloads below ``least_revisit_bytes`` are stored once too, but each of their records is a response.
    """
    records = pages.select(
        F.col(page_id).cast("long").alias("id"),
        F.col(url).cast("string").alias("url"),
        F.coalesce(F.col(payload).cast("binary"), F.lit(b"")).alias("payload"),
    ).withColumn("address", F.sha2("payload", 256))
    records.groupBy("address").agg(
        F.first("payload").alias("payload"),
        F.max("id").alias("newest"),
    ).write.parquet(f"{folder}/payloads")

    newest = pages.sparkSession.read.parquet(f"{folder}/payloads").select("address", "newest")
    size = F.octet_length("payload")
    described = records.select("id", "url", "address", size.alias("size"), sha1_base32(F.col("payload")).alias("digest"))
    revisits = (F.col("size") >= least_revisit_bytes) & F.col("newest").isNotNull() & ~F.col("id").eqNullSafe(F.col("newest"))
    header = _lines(
        F.lit("WARC/1.1"),
        _line("WARC-Type", F.when(F.col("revisit"), "revisit").otherwise("response")),
        F.when(F.col("id").isNotNull(), _line("WARC-Record-ID", F.concat(F.lit(f"<{_RECORD}"), F.col("id"), F.lit(">")))),
        _line("WARC-Date", F.lit(date)),
        _line("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]", "")),
        _line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        F.when(F.col("revisit"), _line("WARC-Refers-To", F.concat(F.lit(f"<{_RECORD}"), F.col("newest"), F.lit(">")))),
        F.when(F.col("revisit"), _line("WARC-Profile", F.lit(_PROFILE))),
        _line("Content-Length", F.when(F.col("revisit"), 0).otherwise(F.col("size")).cast("string")),
    )
    (
        described.join(newest, "address")
        .withColumn("revisit", revisits)
        .select("address", header.alias("header"))
        .write.parquet(f"{folder}/headers")
    )


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Header, payload and payload size of every record. A payload that does not match its address fails the read."""
    checked = F.when(F.sha2("payload", 256) == F.col("address"), F.col("payload")).otherwise(
        F.raise_error(F.concat(F.lit("damaged payload "), F.col("address")))
    )
    payloads = (
        spark.read.parquet(f"{folder}/payloads")
        .select("address", checked.alias("payload"))
        .select("address", "payload", F.octet_length("payload").alias("payload_bytes"))
    )
    return spark.read.parquet(f"{folder}/headers").join(payloads, "address")


def header_field(name: str) -> Column:
    """Value of one line of the header column; null if the header lacks it."""
    return F.nullif(F.regexp_extract("header", rf"\r\n{name}: ([^\r]*)\r\n", 1), F.lit(""))


def original_records(archive: DataFrame) -> DataFrame:
    """Bytes of every record as a WARC file holds them: header, block and two line ends."""
    block = F.when(header_field("WARC-Type") == "response", F.col("payload")).otherwise(F.lit(b""))
    return archive.select(F.concat(F.col("header").cast("binary"), block, F.lit(b"\r\n\r\n")).alias("record"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, read the archive back and describe every record."""
    folder = output_path(spark, "web-archive")
    write_archive(spark.read.parquet(f"{tables_dir}/pages.parquet"), folder)
    page = rf"<{_RECORD}(-?[0-9]+)>"
    return read_archive(spark, folder).select(
        F.regexp_extract(header_field("WARC-Record-ID"), page, 1).try_cast("long").alias("page_id"),
        F.col("payload_bytes").cast("long").alias("payload_bytes"),
        F.regexp_extract(header_field("WARC-Payload-Digest"), "sha1:(.*)", 1).alias("payload_digest"),
        header_field("WARC-Type").alias("record_type"),
        F.regexp_extract(header_field("WARC-Refers-To"), page, 1).try_cast("long").alias("refers_to"),
    )
