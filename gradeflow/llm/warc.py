"""Web archives (WARC 1.1) in which repeated payloads are stored once.

Records are deduplicated by their headers: payload digests are shuffled, not
payloads. The record with the least id of each payload stays a response; the
others become revisit records that refer to it, with headers of their own and no
payload. Reading joins revisits to the responses they refer to.

Archives are written by Spark's text writer, whose line separator is the blank
line that ends a WARC record, and so reach any storage that Spark can write to.
They are read record by record from each record's Content-Length, whatever the
payloads contain.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CRLF = "\r\n"
BLANK_LINE = CRLF * 2
HTTP_HEAD = f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{BLANK_LINE}"
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_ID = "urn:record:"

MIN_REVISIT_BYTES = 100
RECORDS_PER_FILE = 2_000
RECORD_SCHEMA = ("id string, record_type string, target_uri string, refers_to string, "
                 "payload_digest string, payload binary")


# Deduplication ---------------------------------------------------------------

def deduplicate(records: DataFrame, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Add ``payload_digest`` and ``refers_to`` to records ``id, target_uri, payload``.

    ``refers_to`` is the least id with the same payload, null for that record
    itself and for payloads under ``min_bytes`` bytes. A null payload is empty.
    Repeated rows stay: each is written as its id says.
    """
    records = records.withColumn("payload", F.coalesce("payload", F.lit("")))
    records = records.withColumn("payload_digest", F.sha2("payload", 256))
    headers = records.filter(F.octet_length("payload") >= min_bytes).select("id", "payload_digest")
    repeated = (headers.groupBy("payload_digest").agg(F.min("id").alias("refers_to"), F.max("id").alias("last"))
                .filter("refers_to <> last").drop("last"))
    revisits = headers.join(repeated, "payload_digest").filter("id <> refers_to").distinct()
    return records.join(revisits, ["id", "payload_digest"], "left")


# Writing ---------------------------------------------------------------------

def _header(name: str, value: Column) -> Column:
    """One header line, left out when the value is null; line breaks in it become spaces."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), F.regexp_replace(value.cast("string"), r"[\r\n]+", " "),
                               F.lit(CRLF)), F.lit(""))


def _record_id(record: Column) -> Column:
    return F.concat(F.lit(f"<{RECORD_ID}"), record.cast("string"), F.lit(">"))


def write_archives(records: DataFrame, folder: str, date: str) -> None:
    """Write deduplicated records as gzipped WARC files into a new folder.

    ``date`` (such as ``2024-06-30T00:00:00Z``) is the time the records state.
    """
    revisit = F.col("refers_to").isNotNull()
    block = F.concat(F.lit(HTTP_HEAD), F.when(revisit, "").otherwise(F.col("payload")))
    record = F.concat(
        F.lit(f"WARC/1.1{CRLF}"),
        _header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _header("WARC-Record-ID", _record_id(F.col("id"))),
        _header("WARC-Date", F.lit(date)),
        _header("WARC-Target-URI", F.col("target_uri")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "payload_digest")),
        _header("WARC-Refers-To", _record_id(F.col("refers_to"))),
        _header("WARC-Profile", F.when(revisit, IDENTICAL)),
        _header("Content-Type", F.lit("application/http; msgtype=response")),
        _header("Content-Length", F.octet_length(block)),
        F.lit(CRLF), block)
    (records.select(record.alias("value")).write.option("lineSep", BLANK_LINE).option("compression", "gzip")
     .option("zlib.compress.level", "BEST_SPEED").option("maxRecordsPerFile", RECORDS_PER_FILE).text(folder))


# Reading ---------------------------------------------------------------------

def read_records(archive: io.BufferedIOBase) -> Iterator[dict]:
    """The records of one uncompressed WARC stream, in order."""
    while line := archive.readline():
        if not line.strip():
            continue
        headers = {}
        while (line := archive.readline().strip()):
            name, _, value = line.decode().partition(":")
            headers[name.lower()] = value.strip()
        block = archive.read(int(headers["content-length"]))
        _, _, payload = block.partition(BLANK_LINE.encode())
        kind = headers["warc-type"]
        name = lambda field: headers[field].strip("<>").removeprefix(RECORD_ID) if field in headers else None
        yield {"id": name("warc-record-id"), "record_type": kind, "target_uri": headers.get("warc-target-uri"),
               "refers_to": name("warc-refers-to"),
               "payload_digest": headers.get("warc-payload-digest", "").removeprefix("sha256:"),
               "payload": None if kind == "revisit" else payload}


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the archives in a folder; ``payload`` is null for revisits."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder).select("content")
    schema = pa.schema([(name, pa.binary() if kind == "binary" else pa.string())
                        for name, kind in (field.split() for field in RECORD_SCHEMA.split(", "))])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                rows, held = [], 0
                with gzip.open(io.BytesIO(content.as_py())) as archive:
                    for record in read_records(archive):
                        rows.append(record)
                        held += len(record["payload"] or b"")
                        if held > 1 << 24:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return files.mapInArrow(parse, RECORD_SCHEMA)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Headers of all records with ``payload_bytes`` and ``payload_digest`` of the payload they stand for.

    Both are measured on stored payloads; a revisit has those of the response it
    refers to, and nulls if that response is missing.
    """
    measured = records.select("id", "record_type", "target_uri", "refers_to",
                              F.octet_length("payload").cast("long").alias("payload_bytes"),
                              F.when(F.col("payload").isNotNull(), F.sha2("payload", 256)).alias("payload_digest"))
    measured = measured.checkpoint()
    revisits = measured.filter("record_type = 'revisit'").drop("payload_bytes", "payload_digest")
    originals = (measured.filter("record_type = 'response'")
                 .select(F.col("id").alias("refers_to"), "payload_bytes", "payload_digest")
                 .dropDuplicates(["refers_to"]))
    return measured.filter("record_type <> 'revisit'").unionByName(revisits.join(originals, "refers_to", "left"))
