"""Web archives: write pages as WARC records, and read records back from any archive.

A reader can't know where a record starts: the record mark may also stand inside a
payload.  So each task lists, for every mark in its part of a file, where the next
record would start if a record started there.  From the start of the file these
jumps lead from record to record, and marks that they never reach are payload.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm.common import broadcast_if_small, settled

MARK = "WARC/1.1\r\n"
LINE = "\r\n"
RECORD_END = LINE + LINE
HTTP_TYPE = "application/http;msgtype=response"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 of a payload in upper-case base32, as archives state it."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, start, 10), 16, 32), 8, "0") for start in range(1, 41, 10)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """(page_id, payload_digest, refers_to) of each page whose payload a page with a larger id also has.

    Payloads under ``min_bytes`` bytes are never shared.
    """
    payload = F.coalesce("html", F.lit(""))
    digests = settled(pages.where(F.col("page_id").isNotNull() & (F.octet_length(payload) >= min_bytes))
                      .select("page_id", base32_sha1(payload).alias("payload_digest")).distinct())
    last = digests.groupBy("payload_digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    return digests.join(last.drop("n"), "payload_digest").where(F.col("page_id") < F.col("refers_to"))


def write_archives(pages: DataFrame, folder: str, captured_at: str = "2025-01-01T00:00:00Z", min_bytes: int = 0,
                   max_records: int = 50_000) -> None:
    """Write a record for each row of ``pages`` (page_id, url, html) to gzipped archives in the new ``folder``.

    Of pages with equal payloads, that with the largest ``page_id`` is a response and
    the others are revisits of it, without the payload.  A null html is an empty
    payload; a null url gets none; a row without a page_id is a response without a
    record id.  An archive holds at most ``max_records`` records.
    """
    shared = revisits(pages, min_bytes).select(F.col("page_id").alias("__page"), F.col("payload_digest").alias("__digest"), "refers_to")
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", payload.alias("payload"), base32_sha1(payload).alias("digest"))
    rows = rows.join(shared, (F.col("page_id") == F.col("__page")) & (F.col("digest") == F.col("__digest")), "left")
    again = F.col("refers_to").isNotNull()

    def header(name: str, value: Column) -> Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit(LINE)), F.lit(""))

    def urn(page: str) -> Column:
        return F.concat(F.lit("<urn:page:"), F.col(page).cast("string"), F.lit(">"))

    http = F.concat(F.lit(f"HTTP/1.1 200 OK{LINE}Content-Type: text/html; charset=utf-8{LINE}"),
                    header("Content-Length", F.octet_length("payload").cast("string")), F.lit(LINE))
    block = F.concat(http, F.when(again, "").otherwise(F.col("payload")))
    record = F.concat(
        F.lit(MARK), header("WARC-Type", F.when(again, "revisit").otherwise("response")), header("WARC-Record-ID", urn("page_id")),
        header("WARC-Date", F.lit(captured_at)), header("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20]", "")),
        header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")), header("WARC-Refers-To", urn("refers_to")),
        header("WARC-Profile", F.when(again, PROFILE)), header("Content-Type", F.lit(HTTP_TYPE)),
        header("Content-Length", F.octet_length(block).cast("string")), F.lit(LINE), block)
    # Spark's text writer ends each row with the two line ends that close a record.
    (rows.select(record.alias("value")).write.option("lineSep", RECORD_END).option("compression", "gzip")
     .option("maxRecordsPerFile", max_records).text(folder))


def _field(head: Column, name: str) -> Column:
    """A header's value, null if the header is missing."""
    value = F.regexp_extract(head, rf"(?i)(?:^|\r\n){name}:[ \t]*([^\r\n]*)", 1)
    return F.when(value != "", value)


def _segments(spark: SparkSession, folder: str) -> DataFrame:
    """The archives' text between record marks, with the file and the order of each piece in it.

    The files are read more than once, and each time the pieces must have the same
    numbers.  So how the files are divided among tasks is settled here, whatever
    becomes of the cluster and the session's settings in between.
    """
    read = (spark.read.option("lineSep", MARK).text(folder)
            .select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
                    F.monotonically_increasing_id().alias("segment")))
    tasks = read._jdf.javaRDD()
    tasks.getNumPartitions()
    return DataFrame(spark._jsparkSession.createDataFrame(tasks, read._jdf.schema()), spark)


def _record_of_each(jumps: pd.DataFrame) -> pd.DataFrame:
    """For one file: the record to which each segment belongs, by pointer jumping from the file's start.

    ``jumps`` has for every segment its bytes and those that a record starting there would take.
    """
    jumps = jumps.sort_values(["block", "segment"])
    ends = np.cumsum(jumps["bytes"].to_numpy("i8") + len(MARK))
    # The first segment lies before the first mark; each other one follows its mark.
    starts = np.concatenate(([-1], ends[:-1] - len(MARK)))
    n = len(starts)
    goal = starts + jumps["takes"].fillna(-1).to_numpy("i8")
    place = np.searchsorted(starts, goal)
    known = (goal > starts) & (place < n) & (starts[np.minimum(place, n - 1)] == goal)
    jump = np.append(np.where(known, place, n), n)
    reached = np.zeros(n + 1, bool)
    reached[min(1, n)] = n > 1 and starts[1] == 0
    while True:  # each round reaches twice as far
        more = reached.copy()
        more[jump[reached]] = True
        if (more == reached).all():
            break
        reached, jump = more, jump[jump]
    reached = reached[:n]
    segment = jumps["segment"].to_numpy("i8")
    last = np.maximum.accumulate(np.where(reached, np.arange(n), -1))
    record = np.where(last >= 0, segment[last], -1)
    size = np.bincount(last + 1, minlength=n + 1)[last + 1]
    return pd.DataFrame({"segment": segment, "record": record, "parts": size})


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all archives in ``folder``: record_id, record_type, target_uri, refers_to, payload_digest, payload, payload_bytes.

    ``payload`` is the body of the HTTP message, null for revisits; ``payload_bytes``
    is the length that the message states, which revisits keep.  What no record
    covers is left out.  The list of a file's marks (24 bytes each) fits one task;
    the payloads are never gathered.
    """
    segments = _segments(spark, folder)
    head = F.substring_index("value", RECORD_END, 1)
    takes = F.lit(len(MARK)) + F.octet_length(head) + 4 + F.try_to_number(_field(head, "Content-Length"), F.lit("9" * 18)).cast("long") + 4
    jumps = segments.select("file", "block", "segment", F.octet_length("value").cast("long").alias("bytes"), takes.alias("takes"))
    owners = jumps.groupBy("file").applyInPandas(_record_of_each, "segment long, record long, parts long")
    # Nearly all records are one segment: only the others need to be put together.
    odd = settled(owners.where((F.col("parts") > 1) | (F.col("record") < 0)).select("segment", "record"))
    odd = broadcast_if_small(odd)
    whole = segments.join(odd.select("segment"), "segment", "left_anti").select("value")
    pieces = (segments.join(odd.where("record >= 0"), "segment").groupBy("record")
              .agg(F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("segment", "value"))), lambda x: x["value"]), MARK).alias("value")))
    records = whole.unionByName(pieces.select("value"))
    # Bytes, not characters, tell where a part ends.
    raw, http_start = F.col("value").cast("binary"), F.octet_length(head) + 5
    length = F.try_to_number(_field(head, "Content-Length"), F.lit("9" * 18)).cast("int")
    blocks = records.select(head.alias("head"), F.substring(raw, http_start, length).alias("block"))
    http = F.substring_index(F.col("block").cast("string"), RECORD_END, 1)
    page = r"^<urn:page:(-?\d+)>$"
    return blocks.select(
        F.regexp_extract(_field(F.col("head"), "WARC-Record-ID"), page, 1).try_cast("long").alias("record_id"),
        _field(F.col("head"), "WARC-Type").alias("record_type"), _field(F.col("head"), "WARC-Target-URI").alias("target_uri"),
        F.regexp_extract(_field(F.col("head"), "WARC-Refers-To"), page, 1).try_cast("long").alias("refers_to"),
        F.regexp_replace(_field(F.col("head"), "WARC-Payload-Digest"), "^sha1:", "").alias("payload_digest"),
        F.when(_field(F.col("head"), "WARC-Type") == "response",
               F.substring(F.col("block"), F.octet_length(http) + 5, 1 << 30)).alias("payload"),
        _field(http, "Content-Length").try_cast("long").alias("payload_bytes"))
