"""A content-addressed WARC archive: payload bytes once per digest, record headers exactly as they are.

The archive is a folder of two tables.  payloads holds each different payload under its SHA-256;
records holds, per record, the header block of its WARC record and the payload's SHA-256.  Joining the two
gives back every record byte for byte.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
from collections.abc import Iterable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketstar.session import checkpoint_root

_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _name(page: int | None) -> str:
    return f"<urn:page:{'' if page is None else page}>"


def _headers(batches: Iterable[pa.RecordBatch], date: str) -> Iterator[pa.RecordBatch]:
    """The header block of each record: WARC header and HTTP header."""
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            revisit = row["record_type"] == "revisit"
            lines = ["WARC/1.1", f"WARC-Type: {row['record_type']}", f"WARC-Record-ID: {_name(row['page_id'])}",
                     f"WARC-Date: {date}"]
            lines += [f"WARC-Target-URI: {quote(row['url'], safe=':/?#[]@!$&()*+,;=%~')}"] if row["url"] else []
            lines += ["WARC-Payload-Digest: sha1:" + base64.b32encode(bytes.fromhex(row["sha1"])).decode()]
            lines += [f"WARC-Profile: {_PROFILE}", f"WARC-Refers-To: {_name(row['refers_to'])}"] if revisit else []
            lines += ["Content-Type: application/http; msgtype=response",
                      f"Content-Length: {len(_HTTP) + (0 if revisit else row['bytes'])}", "", ""]
            out.append("\r\n".join(lines).encode() + _HTTP)
        yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(out, pa.binary())], ["key", "header"])


def write_archive(pages: DataFrame, folder: str, least: int = 0, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write one WARC record per row of pages (page_id, url, html) to the archive in folder.

    The payload is html in UTF-8; a null is an empty one.  Of records with equal payloads of at least
    least bytes, the one with the smallest page_id is a response and the others revisit it.  Null ids come
    last; of repeated rows with the smallest id, one is the response.
    """
    checkpoint_root(pages.sparkSession)
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    keyed = pages.select("page_id", "url", payload.alias("payload")).withColumn("key", F.sha2("payload", 256))
    order = F.struct(F.col("page_id").isNull().alias("last"), "page_id", "url")
    light = (keyed.groupBy("page_id", "url", "key", F.sha1("payload").alias("sha1"), F.length("payload").alias("bytes"))
             .agg(F.count("*").alias("rows")).checkpoint())
    first = light.groupBy("key").agg(F.min(order).alias("first")).checkpoint()
    revisits = (F.col("bytes") >= least) & ~(order.eqNullSafe(F.col("first")) & (F.col("copy") == 1))
    records = (light.join(first, "key").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("rows"))))
               .select("page_id", "url", "key", "sha1", "bytes", F.when(revisits, "revisit").otherwise("response").alias("record_type"),
                       F.when(revisits, F.col("first.page_id")).alias("refers_to")))
    records.mapInArrow(lambda b: _headers(b, date), "key string, header binary").write.parquet(f"{folder}/records")
    # One row has the first page's id and payload, so nothing is gathered by payload here.
    page = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("")).alias("page")
    own = first.select(page("first.page_id"), "key")
    (keyed.select(page("page_id"), "key", "payload").join(own, ["page", "key"]).dropDuplicates(["page", "key"])
     .select("key", "payload").write.option("compression", "zstd").parquet(f"{folder}/payloads"))


def _verify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for key, payload in zip(batch.column("key").to_pylist(), batch.column("payload")):
            data = payload.as_buffer()
            if hashlib.sha256(data).hexdigest() != key:
                raise ValueError(f"payload {key} does not have its digest")
            rows.append((key, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode()))
        columns = list(zip(*rows)) or [[]] * 3
        yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.string()), pa.array(columns[1], pa.int64()),
                                          pa.array(columns[2], pa.string())], ["key", "payload_bytes", "payload_digest"])


def read_headers(spark: SparkSession, folder: str) -> DataFrame:
    """The archive's records without payloads: key, page_id, record_type, refers_to, digest and length fields."""
    header = F.col("header").cast("string")
    field = lambda name, value: F.regexp_extract(header, f"\r\n{name}: {value}\r\n", 1)
    return spark.read.parquet(f"{folder}/records").select(
        "key", "header", field("WARC-Record-ID", "<urn:page:(-?[0-9]*)>").try_cast("bigint").alias("page_id"),
        field("WARC-Type", "([a-z]+)").alias("record_type"),
        field("WARC-Refers-To", "<urn:page:(-?[0-9]*)>").try_cast("bigint").alias("refers_to"),
        field("WARC-Payload-Digest", "sha1:([A-Z2-7]+)").alias("header_digest"))


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Per record: page_id, payload_bytes, payload_digest, record_type, refers_to, from verified payloads."""
    payloads = spark.read.parquet(f"{folder}/payloads").mapInArrow(
        _verify, "key string, payload_bytes bigint, payload_digest string")
    return (read_headers(spark, folder).join(payloads, "key")
            .select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"))


def original_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every record as the bytes of a WARC file: (page_id, record)."""
    body = F.when(F.col("record_type") == "response", F.col("payload")).otherwise(F.lit(b""))
    return (read_headers(spark, folder).join(spark.read.parquet(f"{folder}/payloads"), "key")
            .select("page_id", F.concat("header", body, F.lit(b"\r\n\r\n")).alias("record")))


def archive_report(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the pages in a new folder, then read the archive back."""
    archive = f"{checkpoint_root(spark)}/archive-{uuid.uuid4().hex}"
    write_archive(spark.read.parquet(f"{folder}/pages.parquet"), archive)
    return read_archive(spark, archive)
