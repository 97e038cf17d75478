"""Web archives: write pages as WARC records, give every record its own gzip member, and read records by offset.

An archive compressed as one gzip stream can only be read from its start. The normaliser inflates such a stream
once, writes each record as a member of its own and puts an index of offsets beside the archive, so that any
record can be read alone and many tasks can share one archive.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

END = "\r\n"
INDEX = "record_id string, record_type string, offset long, length long"
RECORD = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("url", pa.string()), ("refers_to", pa.string()),
                    ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])


def _lines(*parts: Column) -> Column:
    return F.concat(F.concat_ws(END, *parts), F.lit(END + END))


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                   least_bytes: int = 1000, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write one record per page into ``folder``, one whole-file gzip stream per partition.

    Among pages with equal payloads of at least ``least_bytes``, the one with the largest id is a ``response`` and the
    others are ``revisit`` records that refer to it and carry no payload. A null page is an empty payload,
    a null URL is left out, and a null id is written as ``null`` and never referred to. Rows that repeat the largest
    id are all responses.
    """
    spark = pages.sparkSession
    html = F.coalesce(F.col(html_col).cast("string"), F.lit(""))
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).cast("string").alias("url"), html.alias("html")).withColumns(
        {"digest": F.sha1("html"), "size": F.octet_length("html")})
    firsts = (rows.where(F.col("size") >= least_bytes).groupBy(F.col("digest").alias("known"))
              .agg(F.max("id").alias("first"), F.count("*").alias("n")).where("n > 1 and first is not null").drop("n"))
    firsts = spark.read.parquet(_written(firsts, f"{folder}/repeated"))
    again = F.col("first").isNotNull() & ~F.col("first").eqNullSafe(F.col("id"))
    http = _lines(F.lit("HTTP/1.1 200 OK"), F.lit("Content-Type: text/html; charset=utf-8"), F.concat(F.lit("Content-Length: "), "size"))
    block = F.octet_length("http") + F.when(again, 0).otherwise(F.col("size"))
    head = _lines(
        F.lit("WARC/1.0"), F.concat(F.lit("WARC-Type: "), F.when(again, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), F.coalesce(F.col("id").cast("string"), F.lit("null")), F.lit(">")),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"[\r\n]+", " ")), F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), "digest"),
        F.when(again, F.lit("WARC-Profile: http://netpreserve.org/warc/1.0/revisit/identical-payload-digest")),
        F.when(again, F.concat(F.lit("WARC-Refers-To: <urn:page:"), "first", F.lit(">"))),
        F.lit("Content-Type: application/http; msgtype=response"), F.concat(F.lit("Content-Length: "), block))
    joined = rows.join(firsts, (F.col("digest") == F.col("known")) & (F.col("size") >= least_bytes), "left").withColumn("http", http)
    # The writer ends each value with a line end, the second of the two that close a record.
    joined.select(F.concat(head, "http", F.when(again, "").otherwise(F.col("html")), F.lit(END)).alias("value")).write.option(
        "compression", "gzip").option("lineSep", END).text(f"{folder}/streams")


def _written(df: DataFrame, path: str) -> str:
    df.write.parquet(path)
    return path


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path behind a URI or path, as tasks see it."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri) if ":" in uri else f"file://{uri}")


def read_head(stream: BinaryIO) -> tuple[bytes, dict[str, str]]:
    """The next header block, as bytes and by lower-case name; empty at the end of the stream."""
    raw = []
    while line := stream.readline():
        raw.append(line)
        if line == b"\r\n" and len(raw) > 1:
            break
        if line == b"\r\n":
            raw.clear()  # blank lines between records
    fields = (line.decode("utf-8", "replace").partition(":") for line in raw[1:])
    return b"".join(raw), {name.strip().lower(): value.strip() for name, _, value in fields}


def split_members(source: BinaryIO, target: BinaryIO) -> Iterator[tuple[str, str, int, int]]:
    """Copy records from a gzip stream to members of their own; yields id, type, offset and length of each."""
    offset = 0
    with gzip.GzipFile(fileobj=source) as stream:
        while True:
            raw, head = read_head(stream)
            if not raw:
                return
            member = gzip.compress(raw + stream.read(int(head["content-length"])) + b"\r\n\r\n", 6, mtime=0)
            target.write(member)
            yield head["warc-record-id"], head["warc-type"], offset, len(member)
            offset += len(member)


def _normalise(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                name = re.sub(r"(\.txt|\.warc)?\.gz$", "", path.rsplit("/", 1)[1])
                store, root = open_store(folder)
                # Written aside and renamed when whole, so a task that dies or runs twice leaves one good archive.
                aside, n = f"{root}/_{name}-{uuid.uuid4().hex}", 0
                origin, source_path = open_store(path)
                with origin.open_input_stream(source_path, compression=None) as source, \
                        store.open_output_stream(f"{aside}.warc.gz", compression=None) as target, store.open_output_stream(f"{aside}.index") as index:
                    for row in split_members(source, target):
                        index.write("\t".join(map(str, row)).encode() + b"\n")
                        n += 1
                store.move(f"{aside}.warc.gz", f"{root}/{name}.warc.gz")
                store.move(f"{aside}.index", f"{root}/{name}.index")
                yield pa.RecordBatch.from_arrays([pa.array([f"{name}.warc.gz"]), pa.array([n], pa.int64())], names=["archive", "records"])

    return run


def normalise_archives(spark: SparkSession, source: str, folder: str) -> dict[str, int]:
    """Rewrite every gzip archive in ``source`` as one with a member per record, with an index beside it.

    Both folders are shared storage. Returns how many archives and records were written. A task holds one record at a time.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(source).select("path")
    store, root = open_store(folder)
    store.create_dir(root)
    n, records = (files.repartition(max(1, files.count()), "path").mapInArrow(_normalise(folder), "archive string, records long")
                  .agg(F.count("*"), F.sum("records")).first())
    return {"archives": n, "records": records or 0}


def parse_record(record: bytes, with_payload: bool = True) -> dict:
    """One record as a row; digest and length are those of the whole payload, for revisits as their headers state them."""
    raw = io.BytesIO(record)
    _, head = read_head(raw)
    body = raw.read(int(head["content-length"]))
    _, http = read_head(block := io.BytesIO(body))
    row = {"record_id": head["warc-record-id"], "record_type": head["warc-type"], "url": head.get("warc-target-uri"), "refers_to": head.get("warc-refers-to")}
    if row["record_type"] == "revisit":
        return row | {"payload_bytes": int(http["content-length"]), "payload_digest": head["warc-payload-digest"].removeprefix("sha1:"), "payload": None}
    payload = block.read()
    return row | {"payload_bytes": len(payload), "payload_digest": hashlib.sha1(payload).hexdigest(), "payload": payload if with_payload else None}


def _read(folder: str, with_payload: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_store(folder)
        name, archive = None, None
        for batch in batches:
            rows, size = [], 0
            for wanted, offset, length in zip(*(c.to_pylist() for c in batch.columns)):
                if wanted != name:
                    name, archive = wanted, store.open_input_file(f"{root}/{wanted}")
                archive.seek(offset)
                rows.append(parse_record(zlib.decompress(archive.read(length), wbits=31), with_payload))
                size += rows[-1]["payload_bytes"] if with_payload else 1
                if size > 32_000_000:
                    yield pa.RecordBatch.from_pylist(rows, RECORD)
                    rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows, RECORD)

    return run


def read_archives(spark: SparkSession, folder: str, with_payload: bool = True, task_bytes: int = 32_000_000) -> DataFrame:
    """Read every record of the archives in ``folder`` by the offsets in their indexes.

    Returns ``record_id``, ``record_type``, ``url``, ``refers_to``, ``payload_bytes``, ``payload_digest`` (SHA-1, hex) and
    ``payload``, which is null for revisits and if ``with_payload`` is false.
    """
    index = spark.read.option("sep", "\t").option("pathGlobFilter", "*.index").schema(INDEX).csv(folder).select(
        F.regexp_replace(F.element_at(F.split(F.input_file_name(), "/"), -1), "index$", "warc.gz").alias("archive"), "offset", "length")
    tasks = (index.agg(F.sum("length")).first()[0] or 0) // task_bytes + 1
    # Runs of neighbouring records go to one task.
    run = F.floor(F.col("offset") / (task_bytes // 4))
    return index.repartition(max(tasks, 4 * spark.sparkContext.defaultParallelism), "archive", run).sortWithinPartitions("archive", "offset").mapInArrow(
        _read(folder, with_payload), "record_id string, record_type string, url string, refers_to string, payload_bytes long, payload_digest string, payload binary")
