"""Web archives (WARC) with an index of captures in global order.

Pages are written as gzipped WARC files. A payload that several pages share
is stored once; the other pages revisit it. Reading a file back gives a run of
captures, sorted by URL key and time. Runs are merged range by range: Spark
deals the key ranges out to tasks, and each task merges its slices of all runs
with a loser tree."""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PAGES_PER_FILE = 10_000
CAPTURES = ("url_key string, captured_at string, page_id long, url string, payload_bytes long, payload_digest string, "
            "record_type string, refers_to long")


def _base32(hex_digits: Column) -> Column:
    """Upper-case base 32 of 40 hexadecimal digits: five of them are four
    base-32 digits."""
    parts = [F.lpad(F.conv(F.substring(hex_digits, 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, path: str, captured_at: str, least_bytes: int = 0) -> None:
    """Write a record for every row of ``pages`` (page_id, url, html) to WARC
    files in the new folder ``path``.

    Of pages with equal payloads of ``least_bytes`` or more, the one with the
    largest page_id has the payload and the others revisit it. ``captured_at``
    is the time of the crawl (ISO 8601), unless ``pages`` has a string column
    of that name. A null html is an empty payload, a null url an empty one.
    Repeated rows each give a record; other columns are left out."""
    time = F.col("captured_at").cast("string") if "captured_at" in pages.columns else F.lit(captured_at)
    html = F.coalesce("html", F.lit(""))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.coalesce("url", F.lit("")).alias("url"), html.alias("html"),
                        F.coalesce(time, F.lit(captured_at)).alias("time"), F.octet_length(html).alias("n"), F.sha1(html).alias("digest"))
    shared = (rows.where(F.col("n") >= least_bytes).groupBy("digest")
              .agg(F.max("page_id").alias("stored_in"), F.count("*").alias("pages")).where("pages > 1").drop("pages"))
    revisit = F.coalesce(F.col("page_id").isNull() | (F.col("page_id") != F.col("stored_in")), F.lit(False)) & F.col("stored_in").isNotNull()
    end = "\r\n"
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{end}Content-Type: text/html; charset=utf-8{end}Content-Length: "), F.col("n").cast("string"), F.lit(end * 2))
    block = F.when(revisit, http).otherwise(F.concat(http, "html"))
    page = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    one_line = lambda c: F.regexp_replace(c, r"[\r\n]", " ")
    record = F.concat(
        F.lit(f"WARC/1.1{end}WARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit(f"{end}WARC-Record-ID: "), page("page_id"), F.lit(f"{end}WARC-Date: "), one_line("time"),
        F.lit(f"{end}WARC-Target-URI: "), one_line("url"), F.lit(f"{end}WARC-Payload-Digest: sha1:"), _base32(F.col("digest")),
        F.when(revisit, F.concat(F.lit(f"{end}WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest{end}WARC-Refers-To: "), page("stored_in"))).otherwise(""),
        F.lit(f"{end}Content-Type: application/http; msgtype=response{end}Content-Length: "), F.octet_length(block).cast("string"), F.lit(end * 2), block)
    # Two empty lines end a record, so they serve as the text writer's line end.
    (rows.join(shared, "digest", "left").select(record.alias("value")).write.option("lineSep", end * 2)
     .option("compression", "gzip").option("maxRecordsPerFile", PAGES_PER_FILE).text(path))


def url_key(url: str) -> str:
    """The URL with its host turned round, so that a domain's hosts and pages
    sort together; without scheme, port, 'www.' and fragment."""
    rest = url.strip().lower().split("://", 1)[-1].split("#", 1)[0]
    cut = min((i for i in map(rest.find, "/?") if i >= 0), default=len(rest))
    host = rest[:cut].rsplit("@", 1)[-1].split(":", 1)[0].removeprefix("www.")
    return ",".join(reversed(host.split("."))) + ")" + (rest[cut:] or "/")


def read_records(packed: pa.Buffer) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and blocks of a gzipped WARC file, unpacked record by record,
    so that only one of them is in memory besides the packed file."""
    with gzip.GzipFile(fileobj=pa.BufferReader(packed)) as file:
        while file.readline():  # the version
            headers = dict(line[:-2].decode().split(": ", 1) for line in iter(file.readline, b"\r\n"))
            block = file.read(size := int(headers["Content-Length"]))
            if len(block) < size or file.read(4) != b"\r\n\r\n":
                raise ValueError(f"{headers['WARC-Record-ID']} doesn't end where its length says")
            yield headers, block


def _capture(headers: dict[str, str], block: bytes) -> tuple:
    http, payload = block.split(b"\r\n\r\n", 1)
    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
    if headers["WARC-Type"] == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"the payload of {headers['WARC-Record-ID']} doesn't match its digest")
    number = lambda name: int(x) if (x := headers.get(name, "<urn:page:>")[10:-1]) else None
    return (url_key(headers["WARC-Target-URI"]), headers["WARC-Date"], number("WARC-Record-ID"), headers["WARC-Target-URI"],
            int(http.rsplit(b" ", 1)[1]), digest, headers["WARC-Type"], number("WARC-Refers-To"))


def _order(capture: tuple) -> tuple:
    """By URL key, time and page; a missing page id comes first."""
    return capture[0], capture[1], -1 << 63 if capture[2] is None else capture[2]


def merge_runs(runs: list[list[tuple]]) -> Iterator[tuple]:
    """One sorted sequence from sorted runs. Each inner node of the tree
    keeps the loser of its match, so the next capture costs one match for each
    level."""
    k = len(runs)
    heads = [iter(r) for r in runs]
    end = (1,)

    def following(i: int) -> tuple:
        capture = next(heads[i], None)
        return end if capture is None else (0, _order(capture), i, capture)

    leaves = [following(i) for i in range(k)]
    tree, winners = [end] * k, [end] * k + leaves
    for node in range(k - 1, 0, -1):
        winners[node], tree[node] = sorted((winners[2 * node], winners[2 * node + 1]), key=lambda x: x[:3])
    best = winners[1] if k > 1 else (leaves[0] if k else end)
    while best is not end:
        yield best[3]
        i = best[2]
        best, node = following(i), (k + i) // 2
        while node:
            if tree[node][:3] < best[:3]:
                tree[node], best = best, tree[node]
            node //= 2


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The captures of all WARC files in a folder, ordered by URL key, time
    and page_id across the whole result: url_key, captured_at, page_id, url,
    payload_bytes, payload_digest (of the full payload, for revisits too),
    record_type and refers_to (the page that a revisit's payload is stored
    with). An empty folder gives an empty table."""
    names = [x.split()[0] for x in CAPTURES.split(", ")]
    kinds = [pa.int64() if x.endswith(" long") else pa.string() for x in CAPTURES.split(", ")]

    def columns(captures: list[tuple]) -> list[pa.Array]:
        return [pa.array([c[i] for c in captures], kind) for i, kind in enumerate(kinds)]

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch["path"], batch["content"]):
                run = sorted((_capture(*r) for r in read_records(content.as_buffer())), key=_order)
                yield pa.RecordBatch.from_arrays([*columns(run), pa.array([file.as_py()] * len(run), pa.string())], [*names, "file"])

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices: dict[str, list[tuple]] = {}
        for batch in batches:
            for *capture, file in zip(*(c.to_pylist() for c in batch.columns)):
                slices.setdefault(file, []).append(tuple(capture))
        for run in slices.values():
            run.sort(key=_order)  # in order already, unless the shuffle fetched its blocks otherwise
        rows = []
        for capture in merge_runs(list(slices.values())):
            rows.append(capture)
            if len(rows) == 10_000:
                yield pa.RecordBatch.from_arrays(columns(rows), names)
                rows = []
        yield pa.RecordBatch.from_arrays(columns(rows), names)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("path", "content")
    captures = files.mapInArrow(runs, f"{CAPTURES}, file string")
    return captures.repartitionByRange("url_key", "captured_at", "page_id").mapInArrow(merged, CAPTURES)
