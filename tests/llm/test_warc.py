"""Archives round trip: payloads with record marks inside, repeated, empty and null ones."""

from __future__ import annotations

import gzip
import hashlib
import os

import pytest
from pyspark.sql import functions as F

from gradeflow.llm import warc
from gradeflow.plans.storage import fresh_dir

LONG = "<p>ä page that several addresses share</p>" * 5
# Deliberately made to look like the end of one record and the start of another.
TRICKY = f"<pre>x\r\n\r\n\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc</pre>{'.' * 90}\r\n\r\n"
PAGES = [(5, "http://a/5", LONG), (3, "http://a/3", LONG), (9, "http://a/9", LONG), (1, None, None), (2, "http://a\n/2", ""),
         (4, "u", "short"), (6, "u", "short"), (7, "http://t", TRICKY), (8, "http://t", TRICKY), (10, "big", "z" * 3_000_000),
         (11, "u", "é" * 50), (12, "u", "é" * 50), (13, "u", "x" * 99), (14, "u", "x" * 99)]


@pytest.fixture(scope="module")
def folder(spark):
    pages = spark.createDataFrame(PAGES, "id long, target_uri string, payload string").repartition(3)
    path = fresh_dir(spark, "archives")
    warc.write_archives(warc.deduplicate(pages), path, "2024-06-30T00:00:00Z")
    return path


def test_round_trip(spark, folder):
    got = {int(r.id): r for r in warc.read_archives(spark, folder).collect()}
    resolved = {int(r.id): r for r in warc.resolve_revisits(warc.read_archives(spark, folder)).collect()}
    assert len(got) == len(resolved) == len(PAGES)
    for key, uri, payload in PAGES:
        raw = (payload or "").encode()
        first = min(i for i, _, p in PAGES if (p or "").encode() == raw) if len(raw) >= 100 else key
        assert got[key].record_type == ("response" if first == key else "revisit")
        assert got[key].refers_to == (None if first == key else str(first))
        assert got[key].payload == (raw if first == key else None)
        assert got[key].target_uri == (uri and uri.replace("\n", " "))
        assert resolved[key].payload_bytes == len(raw)
        assert resolved[key].payload_digest == got[key].payload_digest == hashlib.sha256(raw).hexdigest()


def test_files_follow_the_format(spark, folder):
    names = [n for n in os.listdir(folder) if n.endswith(".gz")]
    data = b"".join(gzip.open(os.path.join(folder, n)).read() for n in names)
    assert data.startswith(b"WARC/1.1\r\nWARC-Type: ") and data.endswith(b"\r\n\r\n")
    assert data.count(b"\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/") == 4


def test_no_pages_and_lost_responses(spark):
    none = spark.createDataFrame([], "id long, target_uri string, payload string")
    path = fresh_dir(spark, "archives")
    warc.write_archives(warc.deduplicate(none), path, "2024-06-30T00:00:00Z")
    assert warc.read_archives(spark, path).count() == 0
    lost = spark.createDataFrame([("2", "revisit", "u", "1", "d", None)], warc.RECORD_SCHEMA)
    assert [r.payload_bytes for r in warc.resolve_revisits(lost).collect()] == [None]


def test_repeated_rows(spark):
    rows = spark.createDataFrame([(1, "u", LONG)] * 3 + [(2, "u", LONG)] * 2, "id long, target_uri string, payload string")
    got = warc.deduplicate(rows).groupBy("id", "refers_to").agg(F.count("*").alias("n")).collect()
    assert {tuple(r) for r in got} == {(1, None, 3), (2, 1, 2)}
