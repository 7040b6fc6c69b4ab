"""WARC archives that are written with an index and read by byte ranges.

Tasks write archives into a shared folder and return an index row per record:
archive, offset, length, URL and payload digest.  Reading starts from chosen
index rows; ranges that lie close together in an archive are fetched at once.
Equal payloads are stored once and revisited by the other records.
"""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Payloads shorter than this are always stored.
LEAST_REVISITED = 100
#: An archive is closed once it is this long.
ARCHIVE_BYTES = 1 << 30
#: Ranges no further apart than this are read in one piece, of ``READ_BYTES`` at most unless a record is longer.
GAP_BYTES = 1 << 16
READ_BYTES = 1 << 23
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, archive string, offset long, length long"


def _file_system(folder: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(folder if re.match(r"\w+:/", folder) else f"file://{folder}")


def _record(row: dict) -> bytes:
    """One record as a gzip member of its own."""
    revisit = row["record_type"] == "revisit"
    # A line break would end the header early.
    url = re.sub(r"[\r\n]+", " ", row["url"] or "")
    payload = b"" if revisit else row["payload"]
    head = [
        "WARC/1.1", f"WARC-Type: {row['record_type']}", f"WARC-Target-URI: {url}", "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Record-ID: <urn:page:{row['page_id']}>", f"WARC-Payload-Digest: sha256:{row['payload_digest']}",
        f"X-Payload-Length: {row['payload_bytes']}",
        *([f"WARC-Refers-To: <urn:page:{row['refers_to']}>", f"WARC-Profile: {_PROFILE}"] if revisit else []),
        "Content-Type: text/html", f"Content-Length: {len(payload)}",
    ]
    packer = zlib.compressobj(3, wbits=31)
    return packer.compress("\r\n".join(head).encode() + b"\r\n\r\n" + payload + b"\r\n\r\n") + packer.flush()


def parse_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """Headers and content of a record's gzip member."""
    head, _, rest = zlib.decompress(data, wbits=31).partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return headers, rest[: int(headers["Content-Length"])]


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record per row of ``pages`` (page_id, url, html) under ``folder``; returns the index.

    A null html is an empty payload, a null url an empty one.  Among records
    with equal payloads of ``LEAST_REVISITED`` bytes or more, that with the
    smallest page_id holds the payload and the others refer to it; rows that
    repeat this page_id hold it too, as does a payload none of whose rows has a page_id.
    An attempt that fails leaves at most a file that no index row names.  The
    index is lazy: store it before use, since computing it writes the archives.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), payload.alias("payload"))
    rows = rows.withColumns({"payload_bytes": F.octet_length("payload").cast("long"), "payload_digest": F.sha2("payload", 256)})
    copies = rows.where(F.col("payload_bytes") >= LEAST_REVISITED).groupBy("payload_digest").agg(
        F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisit = F.col("first_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first_id"))
    rows = rows.join(copies, "payload_digest", "left").withColumns({
        "record_type": F.when(revisit, "revisit").otherwise("response"), "refers_to": F.when(revisit, F.col("first_id"))})
    columns = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to"]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = _file_system(folder)
        files.create_dir(root, recursive=True)
        out, name = None, None
        for batch in batches:
            found = {"archive": [], "offset": [], "length": []}
            for row in batch.to_pylist():
                if out is None or out.tell() >= ARCHIVE_BYTES:
                    if out is not None:
                        out.close()
                    name = f"{uuid.uuid4().hex}.warc.gz"
                    out = files.open_output_stream(f"{root}/{name}", compression=None)
                record = _record(row)
                for key, value in (("archive", name), ("offset", out.tell()), ("length", len(record))):
                    found[key].append(value)
                out.write(record)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in columns), pa.array(found["archive"], pa.string()), pa.array(found["offset"], pa.int64()), pa.array(found["length"], pa.int64())],
                [*columns, *found])
        if out is not None:
            out.close()

    return rows.select(*columns, F.when(~revisit, F.col("payload")).alias("payload")).mapInArrow(write, INDEX)


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The records behind ``index`` rows: page_id, url, record_type, refers_to, payload_digest, payload_bytes, payload.

    All but the ids that the headers hold comes from the archives.  A revisit
    has a null payload.  Rows are spread over tasks by stretches of an
    archive, and every task reads its own in order.
    """
    wanted = index.select("archive", "offset", "length").withColumn("stretch", F.floor(F.col("offset") / (8 * READ_BYTES)))
    # Index rows are small whatever they fetch, so the number of tasks follows the bytes behind them.
    tasks = (index.agg(F.sum("length")).first()[0] or 0) // (8 * READ_BYTES) + 1
    wanted = wanted.repartition(tasks, "archive", "stretch").sortWithinPartitions("archive", "offset")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = _file_system(folder)

        def fetch(run: list[tuple[str, int, int]]) -> pa.RecordBatch:
            with files.open_input_file(f"{root}/{run[0][0]}") as source:
                start = run[0][1]
                data = source.read_at(run[-1][1] + run[-1][2] - start, start)
            rows = []
            for _, offset, length in run:
                head, payload = parse_record(data[offset - start : offset - start + length])
                number = {k: re.search(r"page:(-?\d+)", head.get(k, "")) for k in ("WARC-Record-ID", "WARC-Refers-To")}
                ids = [int(m[1]) if m else None for m in number.values()]
                revisit = head["WARC-Type"] == "revisit"
                rows.append((ids[0], head["WARC-Target-URI"], head["WARC-Type"], ids[1], head["WARC-Payload-Digest"].removeprefix("sha256:"), int(head["X-Payload-Length"]), None if revisit else payload))
            kinds = (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary())
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)], names)

        run = []
        for batch in batches:
            for place in zip(*(batch.column(c).to_pylist() for c in ("archive", "offset", "length")), strict=True):
                near = run and place[0] == run[-1][0] and place[1] - run[-1][1] - run[-1][2] <= GAP_BYTES
                if run and not (near and place[1] + place[2] - run[0][1] <= READ_BYTES):
                    yield fetch(run)
                    run = []
                run.append(place)
        if run:
            yield fetch(run)

    names = ["page_id", "url", "record_type", "refers_to", "payload_digest", "payload_bytes", "payload"]
    return wanted.mapInArrow(read, "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary")
