"""WARC archives of web pages, and their capture index.

Pages are written as WARC records, each compressed on its own, so that a record
can be fetched by offset and length.  A payload that an earlier page has
already brought becomes a revisit record, which holds headers only.

The index is built by an external merge.  Every archive yields a run of
captures sorted by URL key and time, and the runs are written to the shared
folder.  Then each task takes one range of keys out of all runs and merges
their sorted pieces with a loser tree.  The ranges follow one another, so the
result is one ordered history of captures.  Keys include the page id, so a
single URL or host can be cut into as many ranges as it needs.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote, urlsplit

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import fresh_dir
from ..tables import read_table
from .columns import only

# Payloads of at least this many bytes are stored once.
LEAST_REVISIT_BYTES = 0
PAGES_PER_ARCHIVE = 5_000
CAPTURES_PER_RANGE = 200_000

_REVISIT_PROFILE = "http://netpreservefoundation.org/warc/1.1/revisit/identical-payload-digest"
_READ_BYTES = 8_192
_CAPTURE = ("page_id bigint, url_key string, captured_at timestamp, payload_bytes bigint, payload_digest string, "
            "record_type string, refers_to bigint, archive string, offset bigint, length bigint")
_ORDER = ["url_key", "captured_at", "page_id"]
# Spark's text writer puts a separator after every record; an empty gzip member says nothing.
_SEPARATOR = gzip.compress(b"", mtime=0).decode("latin-1")


def url_key(url: str | None) -> str:
    """Sort key of a URL: host labels from the right, then path and query, without scheme or fragment.

    NULL gives an empty key, and text that isn't a URL is its own key.
    """
    text = (url or "").strip()
    try:
        parts = urlsplit(text)
        host = (parts.hostname or "").removeprefix("www.")
        port = f":{parts.port}" if parts.port not in (None, 80, 443) else ""
    except ValueError:
        return text.lower()
    if not host:
        return text.lower()
    query = f"?{parts.query}" if parts.query else ""
    return f"{','.join(reversed(host.split('.')))}{port}){parts.path or '/'}{query}".lower()


def warc_record(page_id: int | None, url: str | None, captured_at: datetime, payload: bytes,
                refers_to: int | None) -> bytes:
    """One compressed WARC record; a revisit if ``refers_to`` names the page that has the payload."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
            f"WARC-Date: {captured_at:%Y-%m-%dT%H:%M:%SZ}",
            f"WARC-Target-URI: {quote(url or '', safe=':/?#[]@!$&()*+,;=%~' + chr(39))}",
            f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response"]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {_REVISIT_PROFILE}"]
    head.append(f"Content-Length: {len(block)}")
    return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 4, mtime=0)


def read_records(archive: bytes) -> Iterator[tuple[int, int, dict[str, str], bytes]]:
    """Offset, length, headers and block of every record of a compressed archive."""
    at, view = 0, memoryview(archive)
    while at < len(archive):
        member, end, parts = zlib.decompressobj(wbits=31), at, []
        while not member.eof:
            if end >= len(archive):
                raise ValueError(f"archive ends within the record at {at}")
            parts.append(member.decompress(view[end:end + _READ_BYTES]))
            end = min(end + _READ_BYTES, len(archive))
        record, length = b"".join(parts), end - len(member.unused_data) - at
        if record:
            head, _, rest = record.partition(b"\r\n\r\n")
            fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
            yield at, length, fields, rest[:int(fields["Content-Length"])]
        at += length


def _page(uri: str | None) -> int | None:
    number = (uri or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def capture(archive: str, offset: int, length: int, fields: dict[str, str], block: bytes) -> tuple:
    """The index entry of a record. Raises ValueError if a payload doesn't match its digest."""
    http, _, payload = block.partition(b"\r\n\r\n")
    size = int(http.rsplit(b"Content-Length: ", 1)[1])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if fields["WARC-Type"] == "response" and (
            len(payload) != size or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest):
        raise ValueError(f"damaged record at {offset} in {archive}")
    when = datetime.strptime(fields["WARC-Date"], "%Y-%m-%dT%H:%M:%SZ")
    return (_page(fields["WARC-Record-ID"]), url_key(fields["WARC-Target-URI"]), when, size, digest,
            fields["WARC-Type"], _page(fields.get("WARC-Refers-To")), archive, offset, length)


def write_archives(spark: SparkSession, pages: DataFrame, folder: str,
                   least_bytes: int = LEAST_REVISIT_BYTES) -> None:
    """Write every page as a WARC record under ``folder``.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one with
    the smallest ``page_id`` has the response record, and the others are
    revisits of it.  NULL payloads are empty.  Without a column ``captured_at``
    the time of capture is unknown and written as the start of 1970.  Rows that
    repeat a page get a record each.
    """
    when = pages["captured_at"] if "captured_at" in pages.columns else F.lit(datetime(1970, 1, 1, tzinfo=timezone.utc))
    payload = F.coalesce(F.encode("html", "UTF-8"), F.lit(b""))
    rows = pages.select("page_id", "url", F.coalesce(when, F.lit(datetime(1970, 1, 1, tzinfo=timezone.utc)))
                        .alias("captured_at"), payload.alias("payload")).withColumn("digest", F.sha1("payload"))
    repeated = (rows.where(F.octet_length("payload") >= least_bytes).groupBy(F.col("digest").alias("same"))
                .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where(F.col("n") > 1))

    @F.pandas_udf("binary")
    def record(page_id: pd.Series, url: pd.Series, captured_at: pd.Series, payload: pd.Series,
               refers_to: pd.Series) -> pd.Series:
        def number(x: float) -> int | None:
            return None if pd.isna(x) else int(x)
        return pd.Series([warc_record(number(p), u, t, bytes(b), number(r)) for p, u, t, b, r in zip(
            page_id, url, captured_at, payload, refers_to, strict=True)], dtype=object)

    refers = F.when(F.col("first") != F.col("page_id"), F.col("first"))
    as_text = F.col("page_id").cast("string"), refers.cast("string")  # longs with NULLs would become floats
    (rows.join(repeated, rows["digest"] == repeated["same"], "left")
     .select(record(as_text[0], "url", "captured_at", "payload", as_text[1]).cast("string"))
     .write.option("lineSep", _SEPARATOR).option("encoding", "ISO-8859-1")
     .option("maxRecordsPerFile", PAGES_PER_ARCHIVE).text(folder))


def capture_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Index entries of all archives under ``folder``, each archive's own in order."""
    def runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [c.split()[0] for c in _CAPTURE.split(", ")]
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"], strict=True):
                rows = [capture(path.rsplit("/", 1)[-1], *r) for r in read_records(bytes(content))]
                rows.sort(key=lambda r: (r[1], r[2], -1 if r[0] is None else r[0]))
                yield pd.DataFrame(rows, columns=names).astype({"page_id": "Int64", "refers_to": "Int64"})

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder)
    return files.select("path", "content").mapInPandas(runs, _CAPTURE)


def merge_runs(runs: list[list]) -> Iterator:
    """Merge sorted lists with a loser tree: each step replays one path from a leaf to the root."""
    k = len(runs)
    at = [0] * k

    def beats(a: int, b: int) -> bool:
        """Whether run ``a`` goes before run ``b``; used-up runs go last, and ties to the earlier run."""
        if at[a] == len(runs[a]) or at[b] == len(runs[b]):
            return at[a] < len(runs[a]) or (at[b] == len(runs[b]) and a < b)
        x, y = runs[a][at[a]], runs[b][at[b]]
        return x < y or (x == y and a < b)

    if not k:
        return
    losers, winners = [0] * k, [0] * k + list(range(k))
    for node in range(k - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if beats(a, b) else (b, a)
    best = winners[1]
    while at[best] < len(runs[best]):
        yield runs[best][at[best]]
        at[best] += 1
        node = (best + k) // 2
        while node:
            if beats(losers[node], best):
                losers[node], best = best, losers[node]
            node //= 2


def capture_history(spark: SparkSession, runs: DataFrame) -> DataFrame:
    """All captures in order of URL key, time and page id.

    The order holds within each partition and from each partition to the next.
    """
    path = fresh_dir(spark, "capture-runs")
    runs.write.parquet(path)
    stored = spark.read.parquet(path)
    ranges = stored.count() // CAPTURES_PER_RANGE + 1

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = list(batches)
        if not parts:
            return
        rows = pd.concat(parts, ignore_index=True)
        keys = list(zip(rows["url_key"], rows["captured_at"], (int(p or -1) for p in rows["page"]),
                        range(len(rows)), strict=True))
        pieces = [sorted(keys[i] for i in places)  # in order already, unless Spark dealt them otherwise
                  for places in rows.groupby("archive", sort=False).indices.values()]
        order = [key[-1] for key in merge_runs(pieces)]
        for start in range(0, len(order), 10_000):
            yield rows.iloc[order[start:start + 10_000]].drop(columns="page")

    dealt = stored.repartitionByRange(ranges, *_ORDER).withColumn("page", F.col("page_id").cast("string"))
    as_text = dealt.withColumns({c: F.col(c).cast("string") for c in ("page_id", "refers_to")})
    schema = _CAPTURE.replace("page_id bigint", "page_id string").replace("refers_to bigint", "refers_to string")
    merged = as_text.mapInPandas(merge, schema)
    return merged.withColumns({c: F.col(c).cast("bigint") for c in ("page_id", "refers_to")})


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all ``pages`` to WARC archives in the shared folder and return their capture history."""
    archives = fresh_dir(spark, "archives")
    write_archives(spark, only(read_table(spark, folder, "pages"), "page_id", "url", "html"), archives)
    history = capture_history(spark, capture_runs(spark, archives))
    return history.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key",
                          "captured_at", "archive", "offset", "length")
