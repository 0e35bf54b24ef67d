"""Write web pages as WARC archives and build a sorted index of the captures.

A payload that occurs several times is stored once; its other captures are revisit records.
Every archive yields a run of index entries sorted by URL key and time. The runs are cut at
common borders, and each task merges its slice of all runs with a loser tree, so the index
parts follow each other and hold every URL's history in order.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from urllib.parse import urlsplit

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotcast.llm.staging import staged
from lotcast.session import job_folder

RECORDS_PER_FILE = 2000
BREAK = "\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

ENTRY = (
    "url_key string, captured_at string, page_id long, url string, record_type string, payload_bytes long,"
    " payload_digest string, refers_to long, file string, offset long, length long"
)


def base32_sha1(data: Column) -> Column:
    """Upper-case base32 SHA-1: five hex digits at a time make four base32 digits."""
    digest = F.sha1(data)
    parts = [F.lpad(F.conv(F.substring(digest, 1 + 5 * i, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def with_revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Add ``payload_digest``, ``payload_bytes`` and ``refers_to``: the smallest ``page_id``
    with the same payload, null for that page itself and for payloads below ``least_bytes``."""
    html = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", "captured_at", html.alias("html"), base32_sha1(html).alias("payload_digest"))
    rows = rows.withColumn("payload_bytes", F.octet_length("html").cast("long"))
    digests = pages.select("page_id", base32_sha1(html).alias("payload_digest"))
    shared = digests.groupBy("payload_digest").agg(F.min("page_id").alias("first"), F.max("page_id").alias("last")).where("first < last")
    other = (F.col("first") < F.col("page_id")) & (F.col("payload_bytes") >= least_bytes)
    return rows.join(shared.drop("last"), "payload_digest", "left").withColumn("refers_to", F.when(other, F.col("first"))).drop("first")


def record() -> Column:
    """A WARC record without the two line breaks that end it."""
    name = lambda page: F.concat(F.lit("<urn:page:"), page.cast("string"), F.lit(">"))
    header = lambda key, value: F.concat(F.lit(f"{key}: "), value, F.lit(BREAK))
    time = F.date_format(F.coalesce("captured_at", F.timestamp_seconds(F.lit(0))), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{BREAK}Content-Type: text/html; charset=utf-8{BREAK}Content-Length: "), F.col("payload_bytes").cast("string"), F.lit(BREAK * 2))
    revisit = F.col("refers_to").isNotNull()
    body = F.when(revisit, http).otherwise(F.concat(http, "html"))
    link = F.when(revisit, F.concat(header("WARC-Refers-To", name(F.col("refers_to"))), header("WARC-Profile", F.lit(REVISIT_PROFILE))))
    uri = F.regexp_replace(F.regexp_replace("url", "\r", "%0D"), "\n", "%0A")
    return F.concat(
        F.lit(f"WARC/1.1{BREAK}"),
        header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        header("WARC-Record-ID", name(F.col("page_id"))),
        header("WARC-Date", time),
        F.coalesce(header("WARC-Target-URI", uri), F.lit("")),
        header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        F.coalesce(link, F.lit("")),
        header("Content-Type", F.lit("application/http; msgtype=response")),
        header("Content-Length", F.octet_length(body).cast("string")),
        F.lit(BREAK),
        body,
    )


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0) -> None:
    """Write a record per row of ``page_id``, ``url``, ``html`` and ``captured_at``.

    A null page is an empty payload, a null URL gives no target header, a null time is
    1970. Other columns are ignored; an empty table gives a folder without records.
    """
    records = with_revisits(pages, least_bytes).select(record().alias("value"))
    records.write.option("lineSep", BREAK * 2).option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def url_key(url: str) -> str:
    """Host labels from the top-level domain down, then path and query, in lower case:
    ``com,example,www)/a?b``."""
    try:
        parts = urlsplit(url)
        host = (parts.hostname or "").removeprefix("www.")
    except ValueError:  # not a URL; it is its own key
        return url.lower()
    query = f"?{parts.query}" if parts.query else ""
    return f"{','.join(reversed(host.split('.')))}){parts.path or '/'}{query}".lower()


def records(data: bytes) -> Iterator[tuple[int, int, dict[str, str], bytes]]:
    """Offset, length, headers and body of each record of an archive."""
    at = 0
    while at < len(data):
        head = data.index(b"\r\n\r\n", at) + 4
        headers = dict(x.split(": ", 1) for x in data[at:head].decode().split(BREAK)[1:] if x)
        end = head + int(headers["Content-Length"])
        yield at, end - at, headers, data[head:end]
        at = end + 4


def entries(file: str, data: bytes) -> list[tuple]:
    """Index entries of an archive, sorted by URL key and time."""
    page = lambda name: int(name[len("<urn:page:") : -1]) if name else None
    rows = []
    for offset, length, headers, body in records(data):
        size = int(re.search(rb"\r\nContent-Length: (\d+)", body)[1])
        url = headers.get("WARC-Target-URI")
        rows.append(
            (url_key(url or ""), headers["WARC-Date"], page(headers["WARC-Record-ID"]), url, headers["WARC-Type"], size,
             headers["WARC-Payload-Digest"].removeprefix("sha1:"), page(headers.get("WARC-Refers-To")), file, offset, length)
        )
    return sorted(rows, key=lambda r: r[:3])


def merge(runs: list[list[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs with a loser tree: each inner node keeps the loser of its match, so
    the next row costs one match per level."""
    done = (1,)
    width = 1 << max(0, len(runs) - 1).bit_length()
    feeds = [iter(r) for r in runs] + [iter(())] * (width - len(runs))

    def draw(i: int) -> tuple:
        row = next(feeds[i], None)
        return (done, i, None) if row is None else ((0, *row[:3]), i, row)

    losers: list[tuple] = [()] * width

    def play(node: int) -> tuple:
        if node >= width:
            return draw(node - width)
        a, b = play(2 * node), play(2 * node + 1)
        losers[node] = max(a, b, key=lambda x: x[:2])
        return min(a, b, key=lambda x: x[:2])

    best = play(1)
    while best[2] is not None:
        yield best[2]
        node = (best[1] + width) // 2
        best = draw(best[1])
        while node:
            if losers[node][:2] < best[:2]:
                best, losers[node] = losers[node], best
            node //= 2


def capture_index(spark: SparkSession, path: str) -> DataFrame:
    """Index entries of all archives below ``path`` in global order of URL key and time."""
    names = [x.split()[0] for x in ENTRY.split(",")]
    kinds = {"page_id": "int64", "payload_bytes": "int64", "refers_to": "Int64", "offset": "int64", "length": "int64"}

    def scan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for file, data in zip(frame["path"], frame["content"]):
                yield pd.DataFrame(entries(file, data), columns=names).astype(kinds)

    def join_runs(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        runs: dict[str, list[tuple]] = {}
        for frame in frames:  # rows of a run come in its order
            for file, rows in frame.astype({"refers_to": "Int64"}).groupby("file", sort=False):
                runs.setdefault(file, []).extend(rows.itertuples(index=False, name=None))
        merged, batch = merge(list(runs.values())), []
        for row in merged:
            batch.append(row)
            if len(batch) == 10_000:
                yield pd.DataFrame(batch, columns=names).astype(kinds)
                batch = []
        yield pd.DataFrame(batch, columns=names).astype(kinds)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.txt").load(path).select("path", "content")
    found = staged(files.mapInPandas(scan, ENTRY))
    sliced = found.repartitionByRange("url_key", "captured_at", "page_id")
    return sliced.sortWithinPartitions("file", "url_key", "captured_at", "page_id").mapInPandas(join_runs, ENTRY)


def archive_and_index(pages: DataFrame) -> DataFrame:
    """Write pages to new archives in the shared folder and return their capture index."""
    path = job_folder(pages.sparkSession, "archives")
    write_archives(pages, path)
    return capture_index(pages.sparkSession, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at", "file", "offset", "length")
