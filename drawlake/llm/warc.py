"""Web archives (WARC) as a Spark data source, and web pages written to and read from them."""

from __future__ import annotations

import gzip
import io
import os
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo,
                                    Filter, In, InputPartition, WriterCommitMessage)

from drawlake.llm.tables import place_of, stored

PARTITION_BYTES = 1 << 27
BATCH_BYTES = 1 << 23
LEAST_REVISITED = 100  # bytes; smaller payloads are stored each time
PUSHDOWN = "spark.sql.python.filterPushdown.enabled"
#: Columns that come from a header field of the same meaning.
HEADERS = {"record_type": "WARC-Type", "record_id": "WARC-Record-ID", "target_uri": "WARC-Target-URI",
           "date": "WARC-Date", "payload_digest": "WARC-Payload-Digest", "refers_to": "WARC-Refers-To",
           "payload_bytes": "X-Payload-Length"}
SCHEMA = ", ".join(f"{c} string" for c in HEADERS) + ", payload binary"
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_ARROW = pa.schema([(c, pa.string()) for c in HEADERS] + [("payload", pa.binary())])


@dataclass
class Files(InputPartition):
    paths: list[str]


@dataclass
class Written(WriterCommitMessage):
    path: str | None


def storage_uri(location: str) -> str:
    """A location as Arrow knows it: what Hadoop calls ``s3a`` or ``s3n`` is ``s3`` there."""
    return re.sub("^s3[an]://", "s3://", location)


def storage(location: str) -> tuple[fs.FileSystem, str]:
    """The Arrow file system of a location and the path in it."""
    return fs.FileSystem.from_uri(storage_uri(location))


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with the scheme that the cluster gives to paths without one."""
    if re.match(r"[A-Za-z][A-Za-z0-9+.-]*:", path):
        return path
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    default = hadoop.FileSystem.getDefaultUri(spark.sparkContext._jsc.hadoopConfiguration())
    return hadoop.Path(path).makeQualified(default, hadoop.Path(os.getcwd())).toString()


class WarcReader(DataSourceReader):
    """Reads headers first and passes over the content of records that no filter lets through."""

    def __init__(self, options: dict[str, str]):
        self.location = options["path"]
        self.payloads = options.get("payload", "true").lower() == "true"
        self.wanted: list[tuple[str, set]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for f in filters:
            if isinstance(f, (EqualTo, In)) and len(f.attribute) == 1 and f.attribute[0] in HEADERS:
                self.wanted.append((f.attribute[0], set(f.value) if isinstance(f, In) else {f.value}))
            else:
                yield f

    def partitions(self) -> list[Files]:
        """Whole files, small ones together, up to ``PARTITION_BYTES`` where a file allows it."""
        store, root = storage(self.location)
        plan, size = [], PARTITION_BYTES
        for f in sorted(store.get_file_info(fs.FileSelector(root)), key=lambda f: f.path):
            if f.type != fs.FileType.File or f.base_name[0] in "._":
                continue
            if size + f.size > PARTITION_BYTES:
                plan.append(Files([]))
                size = 0
            plan[-1].paths.append(f.path)
            size += f.size
        return plan or [Files([])]

    def read(self, partition: Files) -> Iterator[pa.RecordBatch]:
        store, _ = storage(self.location)
        rows, size = [], 0
        for path in partition.paths:
            with store.open_input_file(path) as file:
                stream = io.BufferedReader(file, 1 << 20)
                if path.endswith(".gz"):
                    stream = io.BufferedReader(gzip.GzipFile(fileobj=stream), 1 << 20)
                for row in self._records(stream):
                    rows.append(row)
                    size += len(row["payload"] or b"") + 500
                    if size >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, _ARROW)
                        rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, _ARROW)

    def _records(self, stream: io.BufferedReader) -> Iterator[dict]:
        while line := stream.readline():
            if not line.startswith(b"WARC/"):
                continue  # the blank lines that end a record
            fields = {}
            while (line := stream.readline()).strip():
                name, _, value = line.decode("utf-8", "replace").partition(":")
                fields[name.strip().lower()] = value.strip()
            length = int(fields.get("content-length", 0))
            row = {c: fields.get(h.lower()) for c, h in HEADERS.items()}
            wanted = all(row[c] in values for c, values in self.wanted)
            if not wanted or not self.payloads:
                stream.seek(length, io.SEEK_CUR)
                if wanted:
                    yield row | {"payload": None}
                continue
            block = stream.read(length)
            if fields.get("content-type", "").startswith("application/http"):
                block = block.partition(b"\r\n\r\n")[2]
            yield row | {"payload": None if row["record_type"] == "revisit" else block}


class WarcWriter(DataSourceArrowWriter):
    """Writes one file a task; files get their final names when all tasks are done."""

    def __init__(self, options: dict[str, str]):
        self.location = options["path"]

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        store, root = storage(self.location)
        store.create_dir(root, recursive=True)
        path, out = f"{root}/_{uuid.uuid4().hex}.warc", None
        for batch in iterator:
            out = out or store.open_output_stream(path)
            for row in batch.to_pylist():
                out.write(self._record(row))
        if out:
            out.close()
        return Written(path if out else None)

    def _record(self, row: dict) -> bytes:
        block = _HTTP + row["payload"] if row["payload"] is not None else b""
        lines = [f"{name}: {_header(row[c])}" for c, name in HEADERS.items() if row[c] is not None]
        head = "\r\n".join(["WARC/1.1", *lines, "Content-Type: application/http; msgtype=response",
                            f"Content-Length: {len(block)}"])
        return head.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"

    def commit(self, messages: list[Written]) -> None:
        store, root = storage(self.location)
        for i, message in enumerate(m for m in messages if m and m.path):
            name = message.path.rpartition("_")[2]
            store.move(message.path, f"{root}/part-{i:05d}-{name}")

    def abort(self, messages: list[Written]) -> None:
        store, _ = storage(self.location)
        for message in messages:
            if message and message.path:
                store.delete_file(message.path)


def _header(value: str) -> str:
    """A header value on one line: control characters and spaces are percent-encoded."""
    return re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", value)


class WarcSource(DataSource):
    """``format("warc")`` with option ``path``, a folder of ``.warc`` or ``.warc.gz`` files as a URI.

    Option ``payload=false`` reads headers only. Equality and IN filters on header columns are
    applied while reading, so the content of other records is never decoded.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(dict(self.options))

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        return WarcWriter(dict(self.options))


def read_warc(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """The records of all archives in a folder; switches on filter push-down for the session."""
    spark.conf.set(PUSHDOWN, "true")
    spark.dataSource.register(WarcSource)
    return spark.read.format("warc").option("payload", str(payload).lower()).load(qualified(spark, path))


def write_pages(pages: DataFrame, path: str, key: str = "page_id", url: str = "url",
                html: str = "html", date: str = "1970-01-01T00:00:00Z") -> None:
    """Write one WARC record for every row of a stored table of web pages.

    Of pages with equal HTML of at least ``LEAST_REVISITED`` bytes the one with the smallest key
    (NULL last, then the one stored first) is written in full; the others are ``revisit`` records that
    name it and hold no content. NULL HTML counts as empty, a NULL URL leaves its header out, and a
    NULL key gives an empty record number. An empty table writes no file. Only the pages that have a
    copy are remembered, and Spark sends that table to all tasks only if it is small.
    """
    spark = pages.sparkSession
    spark.dataSource.register(WarcSource)
    content = F.coalesce(F.col(f"`{html}`").cast("string"), F.lit("")).cast("binary")
    known = pages.select(place_of(pages).alias("row"), F.col(f"`{key}`").cast("string").alias("key"),
                         F.col(f"`{key}`").alias("order"), F.col(f"`{url}`").cast("string").alias("url"),
                         content.alias("html")).withColumn("digest", F.sha2("html", 256))
    first = F.min(F.struct(F.col("order").isNull(), "order", "row", "key"))
    copied = stored(known.where(F.octet_length("html") >= LEAST_REVISITED).groupBy("digest")
                    .agg(first.alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
                    .select(F.col("digest").alias("_digest"), F.col("first.row").alias("first_row"),
                            F.col("first.key").alias("first_key")), "copied-pages")
    found = known.join(copied, F.col("digest") == F.col("_digest"), "left")
    again = F.col("first_row").isNotNull() & (F.col("first_row") != F.col("row"))
    (found.select(F.when(again, "revisit").otherwise("response").alias("record_type"),
                  _record_id(F.col("key")).alias("record_id"), F.col("url").alias("target_uri"),
                  F.lit(date).alias("date"), F.concat(F.lit("sha256:"), "digest").alias("payload_digest"),
                  F.when(again, _record_id(F.col("first_key"))).alias("refers_to"),
                  F.octet_length("html").cast("string").alias("payload_bytes"),
                  F.when(~again, F.col("html")).alias("payload"))
     .write.format("warc").mode("append").option("path", qualified(spark, path)).save())


def _record_id(key: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(F.url_encode(key), F.lit("")), F.lit(">"))


def key_of(record_id: Column) -> Column:
    """The page key in a record number written by ``write_pages``; NULL where it was NULL."""
    key = F.regexp_extract(record_id, "^<urn:page:(.*)>$", 1)
    return F.when(key != "", F.url_decode(key))
