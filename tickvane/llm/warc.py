"""Web pages in WARC files, written and read as rows of bounded chunks.

A large payload is spread over several records, the first of type ``response`` and the rest
of type ``continuation``, so that neither writing nor reading ever joins it up. Reading gives
one row per chunk, with the digest of the payload up to there; the last chunk of a record
carries the digest of the whole.

Files go through Spark's text writer and reader with ``\\r\\n`` as line end. They are
gzip-compressed, so a file is read by one task from start to end.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Most payload bytes in one record.
CHUNK_BYTES = 1 << 20
#: Rows and bytes that are handed on at once.
_ROWS, _BYTES = 500, 8 << 20

_IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

CHUNKS = (
    "record_id long, record_type string, refers_to long, url string, chunk_no int, data binary, "
    "payload_bytes long, payload_digest string, is_last boolean"
)


def _urn(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_id(urn: str | None) -> int | None:
    number = (urn or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def _records(row: dict, date: str) -> Iterator[bytes]:
    """The WARC records of one page, each without its last line end."""
    payload, revisit = row["payload"], row["refers_to"] is not None
    common = {"WARC-Date": date}
    if row["url"] is not None:
        common["WARC-Target-URI"] = quote(row["url"], safe="%/:=&?~#+!$,;'@()*[]")
    first = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": _urn(row["id"]),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(row['digest'])).decode()}",
        "Content-Type": "application/http; msgtype=response",
    }
    if revisit:
        first |= {"WARC-Refers-To": _urn(row["refers_to"]), "WARC-Profile": _IDENTICAL}
    http = (
        f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    ).encode()
    starts = [0] if revisit else range(0, max(len(payload), 1), CHUNK_BYTES)
    for number, start in enumerate(starts, 1):
        block = b"" if revisit else payload[start : start + CHUNK_BYTES]
        if number == 1:
            headers, block = common | first, http + block
        else:
            headers = common | {
                "WARC-Type": "continuation",
                "WARC-Record-ID": f"<urn:page:{row['id']}:{number}>",
                "WARC-Segment-Origin-ID": _urn(row["id"]),
            }
        if len(starts) > 1:
            headers["WARC-Segment-Number"] = str(number)
            if number == len(starts):
                headers["WARC-Segment-Total-Length"] = str(len(http) + len(payload))
        headers["Content-Length"] = str(len(block))
        head = "".join(f"{k}: {v}\r\n" for k, v in headers.items())
        yield b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n"


def write_archive(
    pages: DataFrame,
    path: str,
    id_column: str = "page_id",
    url_column: str = "url",
    payload_column: str = "html",
    least_bytes: int = 0,
) -> None:
    """Writes one record for each page, with equal payloads stored once.

    Of pages with equal payloads of at least ``least_bytes`` bytes, that with the largest id
    becomes a response and the others revisit it; pages with smaller payloads are all
    responses. A null payload is empty, and a null url is left out. Repeated rows are records
    of their own. An empty table gives an archive without records.
    """
    rows = pages.select(
        F.col(id_column).cast("long").alias("id"),
        F.col(url_column).cast("string").alias("url"),
        F.coalesce(F.col(payload_column).cast("binary"), F.lit(b"")).alias("payload"),
    ).withColumn("digest", F.sha1("payload"))
    kept = rows.groupBy("digest").agg(F.max("id").alias("kept"))
    again = (F.col("id") < F.col("kept")) & (F.octet_length("payload") >= least_bytes)
    rows = rows.join(kept, "digest").withColumn("refers_to", F.when(again, F.col("kept")))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[bytes] = []
        for batch in batches:
            for i in range(batch.num_rows):
                for record in _records(batch.slice(i, 1).to_pylist()[0], date):
                    held.append(record)
                    if len(held) >= _ROWS or sum(map(len, held[-8:])) >= _BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array(held, pa.binary())], ["value"])
                        held = []
        if held:
            yield pa.RecordBatch.from_arrays([pa.array(held, pa.binary())], ["value"])

    records = rows.drop("kept").mapInArrow(write, "value binary")
    records.select(F.col("value").cast("string")).write.text(path, compression="gzip", lineSep="\r\n")


class _Reader:
    """Turns the lines of WARC files into chunk rows."""

    def __init__(self) -> None:
        self.part = "between"  # between records, in the headers, in the http headers, in the block
        self.open: dict[str, dict] = {}  # payloads that go on in later records, by record id

    def _begin(self) -> None:
        h = self.headers
        self.left = int(h["content-length"])
        origin = h.get("warc-segment-origin-id")
        if origin:
            self.record = self.open.pop(origin)
        else:
            self.record = {
                "record_id": _page_id(h["warc-record-id"]),
                "record_type": h["warc-type"],
                "refers_to": _page_id(h.get("warc-refers-to")),
                "url": h.get("warc-target-uri"),
                "chunk_no": -1,
                "bytes": 0,
                "sha": hashlib.sha1(),
            }
        self.data: list[bytes] = []
        self.part = "block" if origin else "http"

    def _end(self) -> dict:
        h, r = self.headers, self.record
        data = b"".join(self.data)
        r["chunk_no"] += 1
        r["bytes"] += len(data)
        r["sha"].update(data)
        last = "warc-segment-number" not in h or "warc-segment-total-length" in h
        if not last:
            self.open[h.get("warc-segment-origin-id") or h["warc-record-id"]] = r
        self.part = "between"
        size, digest = r["bytes"], base64.b32encode(r["sha"].digest()).decode()
        if r["record_type"] == "revisit":
            size, digest = r["told"], h["warc-payload-digest"].removeprefix("sha1:")
        row = {k: r[k] for k in ("record_id", "record_type", "refers_to", "url", "chunk_no")}
        return row | {"data": data, "payload_bytes": size, "payload_digest": digest, "is_last": last}

    def line(self, line: bytes) -> dict | None:
        """Takes one line; returns a row when it ends a record."""
        if self.part == "between":
            if line.startswith(b"WARC/"):
                self.headers, self.part = {}, "headers"
            return None
        if self.part == "headers":
            if line:
                name, _, value = line.decode("utf-8", "replace").partition(":")
                self.headers[name.strip().lower()] = value.strip()
                return None
            self._begin()
            return None if self.left else self._end()
        whole = line if self.left <= len(line) else line + b"\r\n"
        self.left -= len(whole)
        if self.part == "block":
            self.data.append(whole)
        elif not line:
            self.part = "block"
        elif line.lower().startswith(b"content-length:"):
            self.record["told"] = int(line.partition(b":")[2])
        return None if self.left > 0 else self._end()


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Chunks of all records under ``path``, as ``CHUNKS`` names them.

    ``payload_bytes`` and ``payload_digest`` (base32 SHA-1) cover the payload up to and with
    the chunk; on a row with ``is_last`` they cover all of it. A revisit holds no data; its
    size and digest are those of the payload it refers to.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, held = _Reader(), []
        kinds = pa.schema(
            [
                ("record_id", pa.int64()),
                ("record_type", pa.string()),
                ("refers_to", pa.int64()),
                ("url", pa.string()),
                ("chunk_no", pa.int32()),
                ("data", pa.binary()),
                ("payload_bytes", pa.int64()),
                ("payload_digest", pa.string()),
                ("is_last", pa.bool_()),
            ]
        )
        for batch in batches:
            for line in batch.column(0):
                row = reader.line(line.as_py())
                if row is not None:
                    held.append(row)
                    if len(held) >= _ROWS or len(row["data"]) * 8 >= _BYTES:
                        yield pa.RecordBatch.from_pylist(held, kinds)
                        held = []
        if held:
            yield pa.RecordBatch.from_pylist(held, kinds)

    lines = spark.read.text(path, lineSep="\r\n").select(F.col("value").cast("binary"))
    return lines.mapInArrow(read, CHUNKS)
