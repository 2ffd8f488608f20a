"""Web archives: writing pages as WARC records and reading archives in parallel.

Each record is a gzip member of its own, so an archive can be entered at any
record. The reader deals out byte ranges of the files. A task scans its range for
the gzip magic number, checks each candidate by unpacking its first bytes, and
owns the records that start inside the range, also when they end behind it.

Pages whose payload equals that of an earlier page become revisit records.
"""

from __future__ import annotations

import datetime as dt
import re
import zlib
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanpulse.llm.scratch import written
from urbanpulse.session import new_run_dir
from urbanpulse.sources.tables import read_table

#: Shorter payloads are stored again rather than referred to.
MIN_REVISIT_BYTES = 100
#: Bytes of an archive that one task scans.
RANGE_BYTES = 16 << 20

GZIP_MAGIC = b"\x1f\x8b\x08"
READ_BYTES = 1 << 16
BATCH_BYTES = 16 << 20
IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD = ("record_id string, record_type string, url string, refers_to string, "
          "payload_digest string, payload_bytes long, payload binary")


def gzip_member(record: bytes) -> bytes:
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(record) + packer.flush()


def warc_record(record_id: str, url: str | None, payload: bytes, digest: str,
                refers_to: str | None, date: str) -> bytes:
    """A response record, or a revisit record with the HTTP header only."""
    http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http + (payload if refers_to is None else b"")
    header = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else re.sub(
            r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url),
        "WARC-Refers-To": refers_to and f"<{refers_to}>",
        "WARC-Profile": refers_to and IDENTICAL_PAYLOAD,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    lines = "".join(f"{k}: {v}\r\n" for k, v in header.items() if v is not None)
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, path: str) -> None:
    """Write a record for each row of ``record_id``, ``url`` and ``payload`` (binary).

    Among records with equal payloads of ``MIN_REVISIT_BYTES`` or more, the one with the
    smallest ``order_key`` holds the payload. A null payload is empty.

    Spark's text writer puts the members on the shared storage and commits each
    task's file once, also when a task is run again. It ends every row with a
    separator; here that is the zero byte in which each member ends anyway.
    """
    payload = F.coalesce("payload", F.lit(b""))
    hashed = pages.select("order_key", "record_id", "url", payload.alias("payload"),
                          F.sha2(payload, 256).alias("digest"))
    large = hashed.filter(F.octet_length("payload") >= MIN_REVISIT_BYTES).select("order_key", "record_id", "digest")
    firsts = (large.groupBy("digest").agg(F.min(F.struct("order_key", "record_id")).alias("first"),
                                          F.count(F.lit(1)).alias("n")).filter("n > 1")
              .select("digest", F.col("first.record_id").alias("first")))
    # Pages are joined by their own ids: a common payload would gather its copies in one task.
    revisits = written(large.join(firsts, "digest").filter(F.col("record_id") != F.col("first"))
                       .select("record_id", "digest", "first").distinct(), "revisits")
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    @F.pandas_udf("binary")
    def member(ids: pd.Series, urls: pd.Series, payloads: pd.Series, digests: pd.Series,
               refers: pd.Series) -> pd.Series:
        rows = zip(ids, urls, payloads, digests, refers)
        return pd.Series([_ending_in_zero(gzip_member(warc_record(*row, date)))[:-1] for row in rows],
                         dtype=object)

    (hashed.join(revisits, ["record_id", "digest"], "left")
     .select(member("record_id", "url", "payload", "digest", "first").cast("string"))
     .write.option("lineSep", "\0").text(path))


def _ending_in_zero(member: bytes) -> bytes:
    """A member ends with the high byte of its size, zero below 16 MiB; else an empty one follows."""
    return member if member.endswith(b"\0") else member + gzip_member(b"")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives under ``path`` with its payload.

    Members that are not WARC records, and a last record that is cut off, are skipped.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "length")
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("length"), F.lit(RANGE_BYTES).cast("long")))
    ranges = files.filter("length > 0").select("path", "length", starts.alias("start"))
    # Rows of ranges are tiny, so without a number of tasks they would all be read by one.
    tasks = files.agg(F.sum(F.floor(F.col("length") / RANGE_BYTES) + 1)).first()[0]
    return ranges.repartition(max(tasks or 1, 1)).mapInPandas(_read_ranges, RECORD)


def _read_ranges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = [part.split()[0] for part in RECORD.split(", ")]
    for batch in batches:
        for path, length, start in batch.itertuples(index=False):
            rows, size = [], 0
            for record in records_in_range(path, start, min(start + RANGE_BYTES, length)):
                rows.append(parse_record(record))
                size += len(record)
                if size > BATCH_BYTES:
                    yield pd.DataFrame(rows, columns=columns)
                    rows, size = [], 0
            yield pd.DataFrame(rows, columns=columns)


def records_in_range(path: str, start: int, end: int) -> Iterator[bytes]:
    """Unpacked WARC records that start in bytes ``start`` to ``end`` of a file."""
    # Spark names a local file with one slash and S3 by its connector.
    uri = re.sub("^s3[an]://", "s3://", re.sub("^file:/*", "file:///", path))
    system, name = fs.FileSystem.from_uri(uri)
    with system.open_input_file(name) as file:
        data = file.read_at(end - start + len(GZIP_MAGIC) - 1, start)
        at = data.find(GZIP_MAGIC)
        while 0 <= at < end - start:
            record, size = unpack_member(file, data, start, at)
            at = at + size if size else data.find(GZIP_MAGIC, at + 1)
            if size and not data.startswith(GZIP_MAGIC, at):
                at = data.find(GZIP_MAGIC, at)
            if record:
                yield record


def unpack_member(file, data: bytes, start: int, at: int) -> tuple[bytes, int]:
    """The WARC record packed at a position, and the packed size; nothing and 0 if there is none."""
    unpacker, parts, fed = zlib.decompressobj(31), [], 0
    view = memoryview(data)
    while not unpacker.eof:
        part = view[at + fed:at + fed + READ_BYTES] or file.read_at(READ_BYTES, start + at + fed)
        if not part:
            return b"", 0  # cut off
        try:
            parts.append(unpacker.decompress(part))
        except zlib.error:
            return b"", 0
        fed += len(part)
        if len(parts) == 1 and parts[0] and not parts[0].startswith(b"WARC/1."):
            return b"", 0
    return b"".join(parts), fed - len(unpacker.unused_data)


def parse_record(record: bytes) -> tuple:
    head, _, block = record.partition(b"\r\n\r\n")
    fields = _fields(head)
    http, _, payload = block[:int(fields["content-length"])].partition(b"\r\n\r\n")
    revisit = fields["warc-type"] == "revisit"
    return (fields["warc-record-id"].strip("<>"), fields["warc-type"], fields.get("warc-target-uri"),
            fields.get("warc-refers-to", "").strip("<>") or None,
            fields["warc-payload-digest"].removeprefix("sha256:"),
            int(_fields(http)["content-length"]) if revisit else len(payload),
            None if revisit else payload)


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def archive_and_read_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive the landed pages and give what the archives hold of each page."""
    pages = read_table(spark, root, "pages").select(
        F.col("page_id").alias("order_key"),
        F.concat(F.lit("urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit(""))).alias("record_id"),
        "url", F.encode("html", "UTF-8").alias("payload"))
    path = new_run_dir(spark, "archives")
    write_archives(pages, path)

    def page(record_id: str):
        return F.expr(f"try_cast(substring_index({record_id}, ':', -1) AS BIGINT)")

    records = read_archives(spark, path)
    digest = F.coalesce(F.sha2("payload", 256), F.col("payload_digest"))
    return records.select(page("record_id").alias("page_id"), "payload_bytes",
                          digest.alias("payload_digest"), "record_type",
                          page("refers_to").alias("refers_to"))
