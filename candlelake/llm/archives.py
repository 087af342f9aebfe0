"""Web archives (WARC) of captured pages, and their index in global order.

Each task writes archives of compressed records, and beside each archive a run:
its captures sorted by URL key and time. Many runs are first merged in groups. Tasks then
merge the runs that are left, each for one range of keys, with a loser tree. The result lists the capture history of
every URL in order and tells where each record lies.
"""

from __future__ import annotations

import base64
import gzip
import uuid
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlelake.llm.inputs import corpus_table, file_system, stored
from candlelake.session import run_dir

ARCHIVE_BYTES = 256 << 20
LEAST_REVISITED_BYTES = 1000    # smaller payloads are stored again
CAPTURES_PER_RANGE = 20_000
CUTS_PER_RUN = 32
MOST_RUNS = 256                 # that a task merges at a time, as a rule

CAPTURE = pa.schema([("url_key", pa.string()), ("time", pa.string()), ("page_id", pa.int64()), ("url", pa.string()),
                     ("archive", pa.string()), ("offset", pa.int64()), ("length", pa.int64())])
CAPTURE_TYPES = "url_key string, time string, page_id long, url string, archive string, offset long, length long"
RUN = pa.schema([("run", pa.string()), ("captures", pa.int64()),
                 ("cuts", pa.list_(pa.struct([("url_key", pa.string()), ("time", pa.string()), ("page_id", pa.int64())])))])
RUN_TYPES = "run string, captures long, cuts array<struct<url_key: string, time: string, page_id: long>>"
RECORD_TYPES = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"


def url_key(url: Column) -> Column:
    """Sorting key that keeps a site's pages together: the host's labels from the
    last to the first, then path and query. Empty for null."""
    host = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    rest = F.regexp_replace(F.regexp_replace(url, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*", ""), "#.*$", "")
    return F.coalesce(F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), rest), F.lit(""))


class LoserTree:
    """Merges sorted runs. Each inner node remembers the loser of its match, so the
    next item is found by replaying one path from a leaf to the root."""

    def __init__(self, runs: list[Iterator[tuple]]) -> None:
        self.runs = runs
        self.heads = [next(run, None) for run in runs]
        self.losers = [-1] * len(runs)
        for leaf in range(len(runs)):
            self._replay(leaf, True)

    def _before(self, one: int, other: int) -> bool:
        a, b = self.heads[one], self.heads[other]
        return a is not None and (b is None or a < b)

    def _replay(self, leaf: int, building: bool = False) -> None:
        node = (leaf + len(self.runs)) // 2
        while node:
            if building and self.losers[node] < 0:
                self.losers[node] = leaf    # waits for the other side's winner
                return
            if self._before(self.losers[node], leaf):
                leaf, self.losers[node] = self.losers[node], leaf
            node //= 2
        self.losers[0] = leaf

    def __iter__(self) -> Iterator[tuple]:
        while self.runs and self.heads[winner := self.losers[0]] is not None:
            yield self.heads[winner]
            self.heads[winner] = next(self.runs[winner], None)
            self._replay(winner)


def _record(page: dict) -> bytes:
    """One compressed record. A revisit holds the response's HTTP head alone."""
    payload = page["payload"]
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = page["refers_to"] is not None
    block = head if revisit else head + payload
    url = "".join((page["url"] or "").splitlines())
    fields = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:capture:{page['page_id']}>",
              f"WARC-Date: {page['time']}", f"WARC-Target-URI: {url}",
              "WARC-Payload-Digest: sha1:" + base64.b32encode(bytes.fromhex(page["digest"])).decode(),
              "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if revisit:
        fields += [f"WARC-Refers-To: <urn:capture:{page['refers_to']}>",
                   "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return gzip.compress("\r\n".join(fields).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 4, mtime=0)


def _parsed(data: bytes) -> dict:
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    sizes = dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])

    def number(field: str) -> int | None:
        text = fields.get(field, "").removeprefix("<urn:capture:").removesuffix(">")
        return int(text) if text not in ("", "None") else None

    revisit = fields["WARC-Type"] == "revisit"
    return {"page_id": number("WARC-Record-ID"), "payload_bytes": int(sizes["Content-Length"]),
            "payload_digest": base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex(),
            "record_type": fields["WARC-Type"], "refers_to": number("WARC-Refers-To"), "payload": None if revisit else payload}


def write_archives(pages: DataFrame, folder: str, fetched: Column | None = None) -> DataFrame:
    """Write a record per row of ``pages`` (page_id, url, html); returns the runs.

    Of equal payloads of at least 1000 bytes, that of the largest page id is
    stored and the others refer to it; rows that repeat that id store it again.
    Null html is an empty payload. ``fetched`` is the capture time, by default the time of writing.
    Only archives of finished task attempts are listed.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("digest"), url_key(F.col("url")).alias("url_key"),
                        F.date_format(fetched if fetched is not None else F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("time"))
    first = (rows.where(F.length("payload") >= LEAST_REVISITED_BYTES).groupBy("digest")
             .agg(F.max("page_id").alias("response"), F.count("*").alias("copies")).where("copies > 1").drop("copies"))
    planned = rows.join(first, "digest", "left").withColumn("refers_to", F.when(~F.col("page_id").eqNullSafe(F.col("response")), F.col("response")))

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = file_system(folder)
        system.create_dir(root, recursive=True)
        records = (page for batch in batches for start in range(0, len(batch), 100) for page in batch.slice(start, 100).to_pylist())
        page = next(records, None)
        while page:
            name, captures, at = uuid.uuid4().hex, [], 0
            with system.open_output_stream(f"{root}/{name}.warc.gz", compression=None) as out:
                while page and at < ARCHIVE_BYTES:
                    data = _record(page)
                    out.write(data)
                    captures.append((page["url_key"], page["time"], -1 if page["page_id"] is None else page["page_id"], page["url"] or "",
                                     f"{folder}/{name}.warc.gz", at, len(data)))
                    at += len(data)
                    page = next(records, None)
            captures.sort()
            with system.open_output_stream(f"{root}/{name}.run") as out:
                pq.write_table(pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*captures), CAPTURE)], schema=CAPTURE), out, row_group_size=5000)
            step = max(1, len(captures) // CUTS_PER_RUN)
            yield pa.RecordBatch.from_pylist([{"run": f"{folder}/{name}.run", "captures": len(captures), "cuts":
                                               [{"url_key": c[0], "time": c[1], "page_id": c[2]} for c in captures[::step]]}], RUN)

    return stored(planned.select("page_id", "url", "payload", "digest", "url_key", "time", "refers_to").mapInArrow(
        written, RUN_TYPES), "runs")


def _run(path: str, low: tuple | None, high: tuple | None) -> Iterator[tuple]:
    """The captures of a run from ``low`` up to before ``high``, a row group at a time."""
    system, name = file_system(path)
    with system.open_input_file(name) as source:
        file = pq.ParquetFile(source)
        for group in range(file.num_row_groups):
            keys = file.metadata.row_group(group).column(0).statistics
            if keys and keys.has_min_max and (low and keys.max < low[0] or high and keys.min > high[0]):
                continue
            for row in zip(*(column.to_pylist() for column in file.read_row_group(group).columns)):
                if high and row[:3] >= high:
                    return
                if not low or row[:3] >= low:
                    yield row


def _batches(captures: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    while rows := list(islice(captures, 5000)):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), CAPTURE)], schema=CAPTURE)


def fewer_runs(runs: DataFrame) -> DataFrame:
    """At most ``MOST_RUNS`` runs with the same captures. Each pass merges groups of about half as many
    into one run each, so the passes grow with the logarithm of the number of runs."""
    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group = [run for batch in batches for run in batch.to_pylist()]
        if not group:
            return
        total = sum(run["captures"] for run in group)
        path, cuts, at, step = f"{group[0]['run'].rsplit('/', 1)[0]}/{uuid.uuid4().hex}.run", [], 0, max(1, total // CUTS_PER_RUN)
        system, name = file_system(path)
        with system.open_output_stream(name) as out, pq.ParquetWriter(out, CAPTURE) as file:
            for batch in _batches(iter(LoserTree([_run(run["run"], None, None) for run in group]))):
                file.write_batch(batch)
                cuts += batch.select(["url_key", "time", "page_id"]).take(pa.array(range(-at % step, len(batch), step), pa.int64())).to_pylist()
                at += len(batch)
        yield pa.RecordBatch.from_pylist([{"run": path, "captures": total, "cuts": cuts}], RUN)

    while (count := runs.count()) > MOST_RUNS:
        runs = stored(runs.select("run", "captures").repartition(-(-2 * count // MOST_RUNS), "run").mapInArrow(merged, RUN_TYPES), "runs")
    return runs


def merged_index(runs: DataFrame) -> DataFrame:
    """All captures in order by URL key, time and page id, over the partitions and
    within them. The driver sees a few keys of each run, from which it cuts the ranges."""
    listed = fewer_runs(runs).collect()
    keys = sorted(tuple(cut) for run in listed for cut in run.cuts)
    count = max(1, -(-sum(run.captures for run in listed) // CAPTURES_PER_RANGE))
    cuts = sorted({keys[len(keys) * i // count] for i in range(1, count)}) if keys else []
    ranges = list(zip([None, *cuts], [*cuts, None]))
    paths = [run.run for run in listed]

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number in batch.column(0).to_pylist():
                yield from _batches(iter(LoserTree([_run(path, *ranges[number]) for path in paths])))

    return runs.sparkSession.range(0, len(ranges), 1, len(ranges)).mapInArrow(merged, CAPTURE_TYPES)


def read_records(index: DataFrame) -> DataFrame:
    """The record of each capture of an index. Revisits have a null payload."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        @lru_cache(maxsize=64)
        def archive(path: str) -> pa.NativeFile:
            system, name = file_system(path)
            return system.open_input_file(name)

        kinds = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                           ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())])
        for batch in batches:
            places = list(zip(*(batch[c].to_pylist() for c in ("archive", "offset", "length"))))
            for start in range(0, len(places), 500):
                yield pa.RecordBatch.from_pylist([_parsed(archive(path).read_at(length, offset))
                                                  for path, offset, length in places[start:start + 500]], kinds)

    return index.select("archive", "offset", "length").mapInArrow(read, RECORD_TYPES)


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to archives, and read every record back through the merged index."""
    runs = write_archives(corpus_table(spark, folder, "pages"), run_dir(spark, "archives"))
    return read_records(merged_index(runs)).drop("payload")
