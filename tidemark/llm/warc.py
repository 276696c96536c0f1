"""Web archives of captured pages, with a two-level index to read single captures.

Pages are sorted by their address with the host reversed, so that captures of a site
lie together. Each write task makes one shard: an archive with one compressed
record per page, and an index of it in compressed blocks of lines. The sparse directory of a shard has
the first key of each block. A lookup finds the shard and the block by binary search, reads
that block, and then only the bytes of the records it names.

Files are written through ``pyarrow.fs``, so the folder can be any path or URI that it knows. Each attempt of a
task has its own file names, and only what finished tasks name belongs to the archive.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from .shared import row_function

BLOCK_LINES = 500
READ_AT_ONCE = 4 << 20
CAPTURED = "1970-01-01T00:00:00Z"
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
SHARD = "name string, first_key string, last_key string, n_records long"
CAPTURE = "page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long, payload binary"


def url_key(url: str | Column) -> Column:
    """``com,example,www)/path?query`` for ``http://www.example.com/path?query#part``; empty for null."""
    url = F.col(url) if isinstance(url, str) else url
    host = F.lower(F.regexp_extract(url, r"^[^:/?#]*://([^/?#]*)", 1))
    rest = F.regexp_extract(url, r"^(?:[^:/?#]*://[^/?#]*)?([^#]*)", 1)
    return F.coalesce(F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), rest), F.lit(""))


def record(page_id: int | None, url: str | None, digest: str, size: int, body: bytes, **more: str) -> bytes:
    """One WARC record, compressed by itself."""
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<urn:x-page:{'' if page_id is None else page_id}>",
        "WARC-Date": CAPTURED,
        **({} if url is None else {"WARC-Target-URI": "".join(url.splitlines())}),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "X-Payload-Length": str(size),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(body)),
        **{name.replace("_", "-"): value for name, value in more.items()},
    }
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields.items()) + "\r\n"
    return gzip.compress(head.encode() + body + b"\r\n\r\n", 6, mtime=0)


def response(page_id: int | None, url: str | None, html: str | None) -> tuple[str, int, bytes]:
    """Digest and size of a page's payload, and its record as the first capture of it."""
    payload = (html or "").encode("utf-8", "replace")
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    return digest, len(payload), record(page_id, url, digest, len(payload), HTTP + payload)


def revisit(page_id: int | None, url: str | None, digest: str, size: int, refers_to: int | None) -> bytes:
    """The record of a page whose payload another capture holds."""
    same = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    target = f"<urn:x-page:{'' if refers_to is None else refers_to}>"
    return record(page_id, url, digest, size, HTTP, WARC_Type="revisit", WARC_Profile=same, WARC_Refers_To=target)


def parse(data: bytes, with_payload: bool = True) -> dict:
    """A record as :data:`CAPTURE` names it; fails if the payload is not what its digest says."""
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    page_id, refers_to = (
        int(number) if (number := fields.get(name, "").removeprefix("<urn:x-page:").rstrip(">")) else None
        for name in ("WARC-Record-ID", "WARC-Refers-To")
    )
    size, digest, payload = int(fields["X-Payload-Length"]), fields["WARC-Payload-Digest"].removeprefix("sha1:"), None
    if fields["WARC-Type"] == "response":
        payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]
        if len(payload) != size or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
            raise ValueError(f"damaged record of page {page_id}")
    return {
        "page_id": page_id,
        "url": fields.get("WARC-Target-URI"),
        "record_type": fields["WARC-Type"],
        "payload_bytes": size,
        "payload_digest": digest,
        "refers_to": refers_to,
        "payload": payload if with_payload else None,
    }


def shard_writer(folder: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Writes the sorted pages of a partition as one shard, and names it."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        name, keys, last = uuid.uuid4().hex, [], None
        lines: list[str] = []
        directory: list[tuple[str, int, int]] = []

        def end_block() -> None:
            block = gzip.compress("\n".join(lines).encode(), 6, mtime=0)
            directory.append((json.loads(lines[0])[0], index.tell(), len(block)))
            index.write(block)
            lines.clear()

        first = next((b for b in batches if len(b)), None)
        if first is None:
            return
        count = 0
        # The records and blocks are compressed one by one, not the files.
        with (
            store.open_output_stream(f"{root}/{name}.warc.gz", compression=None) as archive,
            store.open_output_stream(f"{root}/{name}.cdx.gz", compression=None) as index,
        ):
            for batch in chain([first], batches):
                for row in batch.to_pylist():
                    this = row["page_id"], row["url"], row["digest"]
                    data = row["record"]
                    if data is None or this == last:  # a repeated row revisits the first of its kind
                        data = revisit(*this, row["size"], row["refers_to"])
                    last = this
                    lines.append(json.dumps([row["key"], archive.tell(), len(data)]))
                    archive.write(data)
                    keys = [keys[0] if keys else row["key"], row["key"]]
                    count += 1
                    if len(lines) == BLOCK_LINES:
                        end_block()
            if lines:
                end_block()
        with store.open_output_stream(f"{root}/{name}.json") as file:
            file.write(json.dumps(directory).encode())
        yield pa.RecordBatch.from_pylist([{"name": name, "first_key": keys[0], "last_key": keys[1], "n_records": count}])

    return write


def write_archive(pages: DataFrame, folder: str, least_bytes: int = 0) -> None:
    """Write a record for each row of ``pages`` (``page_id``, ``url``, ``html``) to a new archive in ``folder``.

    Of pages with the same payload of at least ``least_bytes``, the one with the smallest id holds it and the
    others revisit it. A null html counts as empty; null ids and urls stay null. A
    repeated row gets its own record, which revisits the first.
    """
    fs.FileSystem.from_uri(folder)[0].create_dir(fs.FileSystem.from_uri(folder)[1], recursive=True)
    payload = F.coalesce("html", F.lit(""))
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html", F.sha1(payload).alias("same"))
    firsts = pages.groupBy("same").agg(F.min(F.struct(F.col("page_id").isNull(), "page_id", "url")).alias("first"))
    packed = pages.select(
        "page_id", "url", "same", row_function(response, "digest string, size long, record binary")("page_id", "url", "html").alias("x")
    ).select("page_id", "url", "same", "x.*")
    holds = (F.col("size") < least_bytes) | (
        F.col("page_id").eqNullSafe(F.col("first.page_id")) & F.col("url").eqNullSafe(F.col("first.url"))
    )
    records = packed.join(firsts, "same").select(
        url_key("url").alias("key"), "page_id", "url", "digest", "size",
        F.when(holds, F.col("record")).alias("record"), F.col("first.page_id").alias("refers_to"),
    )
    shards = records.repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id", "url", "digest")
    shards.mapInArrow(shard_writer(folder), SHARD).write.parquet(f"{folder}/shards")


def read_ranges(file: pa.NativeFile, ranges: Iterable[tuple[int, int]]) -> Iterator[bytes]:
    """The bytes of ascending (offset, length) ranges; neighbours are read together."""
    group: list[tuple[int, int]] = []
    for offset, length in [*ranges, (-1, 0)]:
        if group and (offset != sum(group[-1]) or offset + length - group[0][0] > READ_AT_ONCE):
            file.seek(begin := group[0][0])
            data = file.read(sum(group[-1]) - begin)
            yield from (data[at - begin : at - begin + size] for at, size in group)
            group = []
        group.append((offset, length))


def read_captures(spark: SparkSession, folder: str, urls: DataFrame, with_payload: bool = True) -> DataFrame:
    """All captures, as :data:`CAPTURE` names them, of the addresses in the column ``url`` of ``urls``.

    Addresses count as equal if they differ in the scheme, the fragment or the case of the host only.
    Addresses without a capture give no row. ``payload`` is null for revisits, or if not asked for.
    """
    # One entry per write task, not per page.
    shards = sorted((s["first_key"], s["last_key"], s["name"]) for s in spark.read.schema(SHARD).parquet(f"{folder}/shards").collect())

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        directories: dict[str, list] = {}
        ends = [last for _, last, _ in shards]
        for batch in batches:
            rows = []
            for key in batch[0].to_pylist():
                for first, _, name in shards[bisect_left(ends, key) :]:
                    if first > key:
                        break
                    if name not in directories:
                        if len(directories) > 8:
                            directories.clear()
                        with store.open_input_stream(f"{root}/{name}.json") as file:
                            directories[name] = json.loads(file.read())
                    blocks = directories[name]
                    low = max(0, bisect_left(blocks, key, key=lambda b: b[0]) - 1)
                    high = bisect_right(blocks, key, key=lambda b: b[0])
                    rows += [{"name": name, "offset": b[1], "length": b[2], "key": key} for b in blocks[low:high]]
            yield pa.RecordBatch.from_pylist(rows, pa.schema([("name", "string"), ("offset", "int64"), ("length", "int64"), ("key", "string")]))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for row in (row for batch in batches for row in batch.to_pylist()):
            with store.open_input_file(f"{root}/{row['name']}.cdx.gz") as index:
                block = gzip.decompress(b"".join(read_ranges(index, [(row["offset"], row["length"])])))
            wanted = set(row["keys"])
            entries = [(at, size) for key, at, size in map(json.loads, block.decode().split("\n")) if key in wanted]
            with store.open_input_file(f"{root}/{row['name']}.warc.gz") as archive:
                found = [parse(data, with_payload) for data in read_ranges(archive, entries)]
            yield pa.RecordBatch.from_pylist(found, captures)

    captures = to_arrow_schema(StructType.fromDDL(CAPTURE))
    keys = urls.select(url_key("url").alias("key")).distinct().repartitionByRange("key").sortWithinPartitions("key")
    blocks = keys.mapInArrow(locate, "name string, offset long, length long, key string")
    # A few bytes name a large block, so the number of tasks follows that of the files, not the size of these rows.
    spread = blocks.repartition(max(1, len(shards)), "name", "offset", "length")
    return spread.groupBy("name", "offset", "length").agg(F.collect_set("key").alias("keys")).mapInArrow(read, CAPTURE)
