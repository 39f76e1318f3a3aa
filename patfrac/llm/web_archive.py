"""Store web pages as WARC archives and read them back as one ordered capture index.

Tasks write their pages as compressed archives, one member per record, straight to
the shared folder; payloads that an earlier page already has become revisit
records.  Each archive is read back as a run of captures sorted by URL key and
time.  Ranges of the whole index then merge their parts of all runs with a
loser tree, so all captures of a URL stand together in the order they were made.
"""

from __future__ import annotations

import datetime as dt
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator, Sequence
from urllib.parse import quote, urlsplit

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patfrac.session import new_run_dir

MIN_SHARED = 100  # shorter payloads are stored again
ARCHIVE_BYTES = 256 << 20
ARCHIVE_RECORDS = 100_000
RANGE_ROWS = 500_000  # captures merged in one task
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_DATE = "%Y-%m-%dT%H:%M:%S.%fZ"


def url_key(url: str) -> str:
    """The URL with its host's parts reversed, so that pages of a domain sort together; without scheme, ``www`` and fragment."""
    try:
        parts = urlsplit(url.strip())
        host, port = parts.hostname or "", parts.port
    except ValueError:
        return url.lower()
    if not host:
        return url.lower()
    labels = re.sub(r"^www\d*\.(?=.*\.)", "", host).split(".")
    own_port = "" if port in (None, 80, 443) else f":{port}"
    return f"{','.join(reversed(labels))}{own_port}){parts.path or '/'}{'?' if parts.query else ''}{parts.query}".lower()


def _record(page_id: int | None, url: str | None, captured: dt.datetime, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    name = lambda i: f"<urn:page:{'' if i is None else i}>"
    block = _HTTP % len(payload) + (payload if refers_to is None else b"")
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": name(page_id),
        "WARC-Date": captured.strftime(_DATE),
        "WARC-Target-URI": quote(url or "", safe="".join(map(chr, range(33, 127)))),
        "WARC-Payload-Digest": f"sha256:{digest}",
        **({} if refers_to is None else {"WARC-Profile": _PROFILE, "WARC-Refers-To": name(refers_to)}),
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def _writer(folder: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Archives of a task's pages; a task that runs again writes new ones, and only those it names count."""
        files, path = FileSystem.from_uri(folder)
        out, name, size, records = None, "", 0, 0
        closed = []
        for batch in batches:
            for start in range(0, len(batch), 500):
                for page_id, url, captured, payload, digest, refers_to in zip(*(c.to_pylist() for c in batch.slice(start, 500).columns)):
                    if out is None:
                        name, size, records = f"{uuid.uuid4().hex}.warc.gz", 0, 0
                        out = files.open_output_stream(f"{path}/{name}", compression=None)
                    record = _record(page_id, url, captured, payload, digest, refers_to)
                    out.write(gzip.compress(record, 6, mtime=0))
                    size, records = size + len(record), records + 1
                    if size >= ARCHIVE_BYTES or records >= ARCHIVE_RECORDS:
                        out.close()
                        closed.append((name, records))
                        out = None
        if out is not None:
            out.close()
            closed.append((name, records))
        yield pa.RecordBatch.from_pylist([{"archive": f"{folder}/{n}", "records": r} for n, r in closed], pa.schema([("archive", pa.string()), ("records", pa.int64())]))

    return write


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record per page into WARC archives in ``folder``, a URI or path that all executors see.

    ``pages`` has ``page_id, url, html`` and may have ``captured_at`` (timestamp;
    the time of writing where it is null or missing); other columns are ignored.
    Of pages with equal payloads of at least 100 bytes the one with the smallest
    ``page_id`` keeps it and the others become revisits of it.  A page without
    ``page_id`` keeps its payload, as do repeated rows of the first page.  Null
    html is an empty payload.  Returns ``archive, records`` for each archive.
    """
    now = F.current_timestamp()
    captured = F.coalesce(F.col("captured_at"), now) if "captured_at" in pages.columns else now
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    stored = pages.select(
        F.col("page_id").cast("long"), F.col("url").cast("string"), captured.cast("timestamp").alias("captured_at"), payload.alias("payload"), F.sha2(payload, 256).alias("digest")
    )
    # Copies are found among digests alone; texts are then dealt out by page, however many pages share one.
    long_ones = stored.where(F.octet_length("payload") >= MIN_SHARED).select("page_id", "digest")
    first = long_ones.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    later = long_ones.join(first, "digest").where("page_id <> refers_to").distinct()
    files, path = FileSystem.from_uri(folder)
    files.create_dir(path, recursive=True)
    typed = stored.join(later, ["page_id", "digest"], "left").select("page_id", "url", "captured_at", "payload", "digest", "refers_to")
    archives = typed.mapInArrow(_writer(folder), "archive string, records long")
    archives.write.parquet(f"{folder}/archives")  # the list is made once: a second run would write other archives
    return pages.sparkSession.read.parquet(f"{folder}/archives")


def _members(stream: pa.NativeFile) -> Iterator[tuple[int, int, bytes]]:
    """Offset, compressed length and content of each member of a gzip file."""
    offset, read, left, member, parts = 0, 0, b"", zlib.decompressobj(31), []
    while left or (left := stream.read(1 << 16)):
        parts.append(member.decompress(left))
        read += len(left) - len(member.unused_data)
        left = member.unused_data
        if member.eof:
            yield offset, read - offset, b"".join(parts)
            offset, member, parts = read, zlib.decompressobj(31), []
    if parts:
        raise EOFError("archive ends inside a record")


def _capture(content: bytes) -> tuple:
    """What a record says, its payload last."""
    head, rest = content.split(b"\r\n\r\n", 1)
    said = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, payload = rest[: int(said["Content-Length"])].split(b"\r\n\r\n", 1)
    number = lambda name: int(text) if (text := said.get(name, "")[10:-1]) else None
    digest = said["WARC-Payload-Digest"].removeprefix("sha256:")
    if said["WARC-Type"] == "response" and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"payload of {said['WARC-Record-ID']} differs from its digest")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    captured = dt.datetime.strptime(said["WARC-Date"], _DATE).replace(tzinfo=dt.timezone.utc)
    url = said["WARC-Target-URI"]
    return url_key(url), captured, number("WARC-Record-ID"), url, said["WARC-Type"], size, digest, number("WARC-Refers-To"), payload


CAPTURE = (
    "url_key string, captured_at timestamp, page_id long, url string, record_type string, payload_bytes long, "
    "payload_digest string, refers_to long, archive string, offset long, length long"
)
_FIELDS = [
    ("url_key", pa.string()), ("captured_at", pa.timestamp("us", "UTC")), ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
    ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("refers_to", pa.int64()), ("archive", pa.string()), ("offset", pa.int64()), ("length", pa.int64()),
]


def _order(key: str, captured: dt.datetime, page_id: int | None) -> tuple:
    return key, captured, page_id is not None, page_id or 0


def _opened(archive: str) -> pa.NativeFile:
    files, path = FileSystem.from_uri(archive)
    return files.open_input_stream(path, compression=None)


def _sorted_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for archive in batch.column(0).to_pylist():
            with _opened(archive) as stream:
                rows = [(*_capture(content)[:-1], archive, offset, length) for offset, length, content in _members(stream)]
            rows.sort(key=lambda r: _order(*r[:3]))
            columns = [pa.array(c, kind) for c, (_, kind) in zip(zip(*rows), _FIELDS)]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(range(len(rows)), pa.int64())], [*(n for n, _ in _FIELDS), "place"])


def _payloads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for archive in batch.column(0).to_pylist():
            with _opened(archive) as stream:
                for _, _, content in _members(stream):
                    said = _capture(content)
                    if said[4] == "response":
                        yield pa.RecordBatch.from_arrays([pa.array([said[2]], pa.int64()), pa.array([said[-1]], pa.binary())], ["page_id", "payload"])


def _spread(archives: DataFrame) -> DataFrame:
    """The archives' names, one in each task."""
    return archives.select("archive").repartition(max(1, archives.count()), "archive")


def read_payloads(archives: DataFrame) -> DataFrame:
    """``page_id, payload`` of every response in the archives; a revisit has the payload of the page it refers to."""
    return _spread(archives).mapInArrow(_payloads, "page_id long, payload binary")


def merge_runs(runs: Sequence[Sequence]) -> Iterator[tuple[int, int]]:
    """Run and place of all entries of sorted runs, from the smallest on; of equal ones the earlier run's comes first.

    Each inner node of a loser tree remembers the run that lost there, so an
    entry costs one comparison per level.
    """
    k = len(runs)
    at = [0] * k

    def beats(a: int, b: int) -> bool:
        if at[a] == len(runs[a]) or at[b] == len(runs[b]):
            return at[a] < len(runs[a])
        x, y = runs[a][at[a]], runs[b][at[b]]
        return x < y or (x == y and a < b)

    winners, losers = [0] * k + list(range(k)), [0] * k
    for node in range(k - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if beats(a, b) else (b, a)
    best = winners[1] if k > 1 else 0
    while k and at[best] < len(runs[best]):
        yield best, at[best]
        at[best] += 1
        node = (best + k) // 2
        while node:
            if beats(losers[node], best):
                losers[node], best = best, losers[node]
            node //= 2


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One range of the index from its parts of all runs."""
    held = list(batches)
    if not held:
        return
    table = pa.Table.from_batches(held)
    run = table["archive"].combine_chunks().dictionary_encode().indices.to_numpy()
    arrived = np.lexsort((table["place"].to_numpy(), run))  # a shuffle may mix the rows of a run
    cuts = np.flatnonzero(np.diff(run[arrived], prepend=-1))
    keys = list(map(_order, *(table[n].take(pa.array(arrived)).to_pylist() for n in ("url_key", "captured_at", "page_id"))))
    runs = [keys[a:b] for a, b in zip(cuts, [*cuts[1:], len(keys)])]
    order = arrived[[cuts[r] + place for r, place in merge_runs(runs)]]
    yield from table.drop_columns(["place"]).take(pa.array(order)).combine_chunks().to_batches(max_chunksize=10_000)


def capture_index(archives: DataFrame) -> DataFrame:
    """All records of WARC archives in the order of URL key, time and page.

    ``archives`` names them in ``archive``; each row of the result says what its
    record holds and where it stands (``offset`` and ``length`` in the compressed
    file).  Partitions follow each other in order.  Payloads are checked against
    their digests on the way.  An empty list of archives gives an empty index.
    """
    path = new_run_dir(archives.sparkSession, "capture_index")
    _spread(archives).mapInArrow(_sorted_runs, f"{CAPTURE}, place long").write.parquet(path)
    runs = archives.sparkSession.read.parquet(path)
    ranges = max(int(runs.sparkSession.conf.get("spark.sql.shuffle.partitions")), runs.count() // RANGE_ROWS)
    return runs.repartitionByRange(ranges, "url_key", "captured_at", "page_id").mapInArrow(_merged, CAPTURE)


def archived_pages(pages: DataFrame) -> DataFrame:
    """Write ``pages`` as archives into the shared work folder and return their capture index."""
    return capture_index(write_archives(pages, new_run_dir(pages.sparkSession, "web_archive")))
