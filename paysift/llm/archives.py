"""Web pages as WARC archives with a globally ordered capture index.

Spark writes the archives and reads them back, so they may lie in any store
it knows. Each archive yields a run of captures sorted by URL key and time;
the runs are merged range by range with a loser tree, which gives the history
of every URL in order across all archives.
"""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections.abc import Iterator
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.session import work_dir
from paysift.sources.tables import read_table

# Payloads from this size on are stored once; later equal ones refer to the stored one.
REVISIT_BYTES = 1_000

# Text that goes into one archive, and captures that one merge task orders.
ARCHIVE_BYTES = 64 << 20
MERGE_ROWS = 200_000

END = "\r\n\r\n"

INDEX = ("url_key string, captured_at string, page_id long, url string, record_type string, refers_to long, "
         "payload_bytes long, payload_digest string, archive string, offset long")
_FIELDS = [part.split()[0] for part in INDEX.split(", ")]
_TYPES = pa.schema([(n, pa.int64() if p.endswith("long") else pa.string())
                    for n, p in zip(_FIELDS, INDEX.split(", "), strict=True)])


def url_key(url: str) -> str:
    """The sort key of a URL: host from its last part to its first, then path and query, without fragment."""
    host, slash, path = re.sub(r"^[a-z][a-z0-9+.\-]*://|#.*$", "", url, flags=re.I | re.S).partition("/")
    host = host.rpartition("@")[2].lower().removeprefix("www.")
    host, _, port = host.partition(":")
    return ",".join(reversed(host.split("."))) + (f":{port}" if port not in ("", "80", "443") else "") + ")/" + path


def _payload() -> Column:
    return F.encode(F.coalesce(F.col("html"), F.lit("")), "UTF-8")


def _page_key() -> Column:
    """Id and digest of a page in one string; a missing id leaves the digest alone."""
    return F.concat_ws(":", F.col("page_id"), F.sha1(_payload()))


def plan_records(pages: DataFrame) -> DataFrame:
    """Size, digest, record type and the page referred to, once for each id and payload.

    Among equal payloads of at least ``REVISIT_BYTES`` bytes the one with the
    largest page_id is stored; the others revisit it. Null html is empty. Pages
    without an id are always stored, and rows that repeat the stored id and
    payload are stored again.
    """
    digests = pages.select("page_id", F.octet_length(_payload()).cast("long").alias("payload_bytes"),
                           F.sha1(_payload()).alias("payload_digest"), _page_key().alias("page_key"))
    stored = (digests.where(F.col("payload_bytes") >= REVISIT_BYTES).groupBy("payload_digest")
              .agg(F.max("page_id").alias("stored")).withColumnRenamed("payload_digest", "stored_digest"))
    same = (F.col("payload_digest") == F.col("stored_digest")) & (F.col("payload_bytes") >= REVISIT_BYTES)
    revisit = F.coalesce(F.col("stored") != F.col("page_id"), F.lit(False))
    return digests.join(stored, same, "left").select(
        "page_key", "payload_bytes", "payload_digest",
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        F.when(revisit, F.col("stored")).alias("refers_to")).dropDuplicates(["page_key"])


def _record(captured_at: Column) -> Column:
    """The WARC record of a row, without the blank lines that end it."""
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("payload_bytes"), F.lit(END))
    revisit = F.col("record_type") == "revisit"
    body = F.when(revisit, F.lit("")).otherwise(F.coalesce(F.col("html"), F.lit("")))
    # White space and control characters would end a header line.
    url = F.regexp_replace(F.coalesce(F.col("url"), F.lit("")), r"[\x00-\x20\x7F]", "")
    return F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.col("record_type"),
        F.lit("\r\nWARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">\r\nWARC-Target-URI: "), url,
        F.lit("\r\nWARC-Date: "), captured_at,
        F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("payload_digest"),
        F.when(revisit, F.concat(F.lit("\r\nWARC-Refers-To: <urn:page:"), F.col("refers_to"), F.lit(">\r\nWARC-Profile: "
               "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))).otherwise(F.lit("")),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("payload_bytes")), F.lit(END), http, body)


def write_archives(pages: DataFrame, path: str, captured_at: Column | None = None) -> None:
    """Write one record per row to gzip archives of about ``ARCHIVE_BYTES`` of text under ``path``.

    Rows with the same id or none each get a record.
    ``captured_at`` is the capture time in WARC notation; pages without one
    count as captured at the epoch.
    """
    plan = plan_records(pages).checkpoint()
    size = plan.agg(F.sum(F.when(F.col("record_type") == "response", F.col("payload_bytes")))).first()[0] or 0
    archives = max(math.ceil(size / ARCHIVE_BYTES), pages.sparkSession.sparkContext.defaultParallelism)
    when = F.coalesce(captured_at if captured_at is not None else F.lit(None).cast("string"), F.lit("1970-01-01T00:00:00Z"))
    parts = pages.select("page_id", "url", "html", when.alias("captured_at"), _page_key().alias("page_key")).repartition(
        archives, "page_key")
    (parts.join(plan.repartition(archives, "page_key"), "page_key").select(_record(F.col("captured_at")).alias("value"))
     .write.option("lineSep", END).option("compression", "gzip").text(path))


def read_records(compressed: memoryview) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Offset in the unpacked archive, header fields and block of each record, unpacked as it is read."""
    unpack, buffer, taken, at = zlib.decompressobj(31), bytearray(), 0, 0

    def need(size: int | None) -> int:
        """Unpack until ``size`` bytes wait, or with None a whole header; -1 at the end."""
        nonlocal taken
        searched = 0
        while (found := buffer.find(b"\r\n\r\n", searched) if size is None else size if len(buffer) >= size else -1) < 0:
            if taken >= len(compressed):
                return -1
            searched = max(0, len(buffer) - 3)
            buffer.extend(unpack.decompress(compressed[taken:taken + (1 << 16)]))
            taken += 1 << 16
        return found

    while (head := need(None)) >= 0:
        lines = bytes(buffer[:head]).decode().split("\r\n")
        if lines[0] != "WARC/1.1":
            raise ValueError(f"no record starts at byte {at}")
        fields = dict(line.split(": ", 1) for line in lines[1:])
        whole = head + 4 + int(fields["Content-Length"]) + 4
        if need(whole) < 0:
            raise ValueError(f"the record at byte {at} is cut short")
        yield at, fields, bytes(buffer[head + 4:whole - 4])
        del buffer[:whole]
        at += whole


def _number(urn: str | None) -> int | None:
    number = unquote(urn[10:-1]) if urn else ""
    return int(number) if number else None


def _order(row: tuple) -> tuple:
    """Captures sort by URL key, time and page; those of pages without an id come first."""
    key, captured_at, page = row[:3]
    return key, captured_at, page is not None, page or 0


def index_archives(spark: SparkSession, path: str) -> DataFrame:
    """The captures of every archive, each archive's in the order of key, time and page, numbered by ``place``.

    Payloads are hashed again, and one that differs from its record's digest
    raises an error.
    """
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch["path"].to_pylist(), batch["content"], strict=True):
                run = []
                for offset, fields, block in read_records(memoryview(content.as_buffer())):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                    stored = fields["WARC-Type"] == "response"
                    if stored and hashlib.sha1(payload).hexdigest() != digest:
                        raise ValueError(f"{name}: the payload at byte {offset} does not match its digest")
                    size = len(payload) if stored else int(http.rpartition(b": ")[2])
                    url = fields.get("WARC-Target-URI", "")
                    run.append((url_key(url), fields["WARC-Date"], _number(fields["WARC-Record-ID"]), url,
                                fields["WARC-Type"], _number(fields.get("WARC-Refers-To")), size, digest,
                                name.rpartition("/")[2], offset))
                run.sort(key=_order)
                for at in range(0, len(run), 10_000):
                    columns = zip(*run[at:at + 10_000], strict=True)
                    arrays = [pa.array(c, t.type) for c, t in zip(columns, _TYPES, strict=True)]
                    places = pa.array(range(at, at + len(arrays[0])), pa.int64())
                    yield pa.RecordBatch.from_arrays([*arrays, places], [*_FIELDS, "place"])

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(index, f"{INDEX}, place long")


def merge_runs(runs: list[list[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs with a loser tree: each step replays one path of matches from a leaf to the root.

    Inner nodes hold the run that lost there, and the root's winner gives the
    next row; runs are compared by key, time and page.
    """
    k = len(runs)
    heads = [0] * k

    def key(run: int) -> tuple:
        return (0, _order(runs[run][heads[run]])) if heads[run] < len(runs[run]) else (1, ())

    losers, winners = [0] * k, [0] * k + list(range(k))
    keys = [key(run) for run in range(k)]
    for node in range(k - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if keys[a] <= keys[b] else (b, a)
    winner = winners[1] if k else 0
    while k and not keys[winner][0]:
        yield runs[winner][heads[winner]]
        heads[winner] += 1
        keys[winner] = key(winner)
        node = (winner + k) // 2
        while node:
            if keys[losers[node]] < keys[winner]:
                winner, losers[node] = losers[node], winner
            node //= 2


def merge_index(captures: DataFrame) -> DataFrame:
    """Order all captures by URL key, time and page.

    Captures are parted into ranges of that order, so a URL with very many
    captures spreads over several tasks; each task merges what the archives'
    runs hold of its range.
    """
    captures = captures.checkpoint()
    ranges = math.ceil(captures.count() / MERGE_ROWS) or 1

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs: dict[str, list[tuple]] = {}
        for batch in batches:
            for row in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                runs.setdefault(row[_FIELDS.index("archive")], []).append(row)
        for run in runs.values():  # a shuffle keeps the rows of a run but not the order of its blocks
            run.sort(key=lambda r: r[-1])
        merged, out = merge_runs(list(runs.values())), []
        for row in merged:
            out.append(row[:-1])
            if len(out) == 10_000:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t.type) for c, t in zip(zip(*out, strict=True), _TYPES, strict=True)], _FIELDS)
                out = []
        if out:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t.type) for c, t in zip(zip(*out, strict=True), _TYPES, strict=True)], _FIELDS)

    ordered = captures.repartitionByRange(ranges, "url_key", "captured_at", "page_id")
    return ordered.mapInArrow(merge, INDEX)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages and return the capture index that the archives give when read back."""
    path = f"{work_dir(spark, 'archives')}/warc"
    write_archives(read_table(spark, data_dir, "pages"), path)
    index = merge_index(index_archives(spark, path))
    first = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return index.select(*first, *[c for c in index.columns if c not in first])
