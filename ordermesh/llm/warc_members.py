"""WARC archives: one gzip member per record, with an index of offsets.

A writer that compresses a whole file as one gzip stream makes archives that
can only be read from the start. The normaliser inflates such a stream once,
writes every record as a gzip member of its own, and lists the offsets in a
file beside the archive.
"""

from __future__ import annotations

import gzip
import json
import re
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermesh.llm.shared import shared_folder

#: Ends every record; the writer puts it between the rows it writes.
RECORD_END = "\r\n\r\n"
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_READ_BYTES = 1 << 20
#: Records that one task reads back in a row.
RECORDS_PER_READ = 500


def payload_digest(payload: Column) -> Column:
    """SHA-1 of a text in upper-case base 32."""
    def spelled(hexadecimal: Column) -> Column:
        """Five hexadecimal digits give four of base 32."""
        group = lambda i: F.conv(F.substring(hexadecimal, F.floor(i / 4).cast("int") * 5 + 1, F.lit(5)), 16, 10)
        digit = lambda i: F.floor(group(i).cast("long") / F.pow(F.lit(32), 3 - i % 4)).cast("int") % 32
        letter = lambda i: F.substring(F.lit(_BASE32), digit(i) + 1, F.lit(1))
        return F.concat_ws("", F.transform(F.lit(list(range(32))), letter))

    # As an element of an array, the digest is computed once, not for every letter.
    return F.transform(F.array(F.sha1(payload)), spelled)[0]


def with_originals(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Add ``payload``, its digest, and ``refers_to``: the smallest id with an equal payload.

    ``refers_to`` is null for that page itself and for payloads below ``least_bytes``.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("payload"))
    rows = rows.withColumn("payload_digest", payload_digest(F.col("payload")))
    size = F.octet_length("payload")
    first = (
        rows.where(size >= least_bytes)
        .groupBy(F.col("payload_digest").alias("digest"))
        .agg(F.min("page_id").alias("first"), F.count("*").alias("pages"))
        .where("pages > 1")
    )
    return rows.join(first, F.col("payload_digest") == F.col("digest"), "left").select(
        "page_id", "url", "payload", "payload_digest", F.expr("nullif(first, page_id)").alias("refers_to")
    )


def record(pages: DataFrame) -> Column:
    """WARC record of a page without its end: a response, or a revisit of an equal one.

    A revisit keeps the HTTP headers, which tell the payload's full length.
    """
    revisit = F.col("refers_to").isNotNull()
    urn = lambda column: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(column).cast("string"), F.lit("none")), F.lit(">"))
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.octet_length("payload").cast("string"),
        F.lit(RECORD_END),
    )
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("payload")))
    url = F.regexp_replace(F.coalesce("url", F.lit("about:blank")), r"\s", "%20")
    return F.concat(
        F.lit("WARC/1.0\r\nWARC-Type: "),
        F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: "), urn("page_id"),
        F.lit("\r\nWARC-Date: 1970-01-01T00:00:00Z\r\nWARC-Target-URI: "), url,
        F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("payload_digest"),
        F.when(revisit, F.concat(
            F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"),
            F.lit("\r\nWARC-Refers-To: "), urn("refers_to"),
        )).otherwise(""),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length(block).cast("string"),
        F.lit(RECORD_END), block,
    )


def write_streams(pages: DataFrame, folder: str) -> None:
    """Write pages as WARC files that are one gzip stream each."""
    pages.select(record(pages).alias("value")).write.option("compression", "gzip").option("lineSep", RECORD_END).text(folder)


def _located(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri) if ":" in uri else f"file://{uri}")


def _inflated(stream) -> Iterator[bytes]:
    inflater = zlib.decompressobj(31)
    while chunk := stream.read(_READ_BYTES):
        while chunk:
            yield inflater.decompress(chunk, _READ_BYTES)
            chunk = inflater.unconsumed_tail
            if inflater.eof:  # another member may follow
                chunk, inflater = inflater.unused_data, zlib.decompressobj(31)
    yield inflater.flush()


def split_records(parts: Iterator[bytes]) -> Iterator[bytes]:
    """Whole records of an inflated WARC stream, by their Content-Length."""
    held = bytearray()
    needed = None
    for part in parts:
        held += part
        while True:
            if needed is None:
                head = held.find(b"\r\n\r\n")
                if head < 0:
                    break
                needed = head + 8 + int(re.search(rb"\r\ncontent-length:\s*(\d+)", held[: head + 2], re.I)[1])
            if len(held) < needed:
                break
            yield bytes(held[:needed])
            del held[:needed]
            needed = None
    if held.strip():
        raise ValueError("a WARC stream ends within a record")


def normalise(source: str, target: str) -> int:
    """Rewrite one archive with a gzip member per record; returns their number.

    Writes ``target`` and the index ``target + ".index"``, one JSON line for each
    record with ``archive``, ``start`` and ``length``. Both appear under their names only when
    they are whole, so a task that is run again does no harm.
    """
    read_from, source_path = _located(source)
    store, path = _located(target)
    mark, start, count = uuid.uuid4().hex, 0, 0
    with (
        read_from.open_input_stream(source_path, compression=None) as stream,
        store.open_output_stream(f"{path}.{mark}", compression=None) as out,
        store.open_output_stream(f"{path}.index.{mark}", compression=None) as index,
    ):
        for whole in split_records(_inflated(stream)):
            member = gzip.compress(whole, 6, mtime=0)
            out.write(member)
            index.write(json.dumps({"archive": target, "start": start, "length": len(member)}).encode() + b"\n")
            start += len(member)
            count += 1
    store.move(f"{path}.{mark}", path)
    store.move(f"{path}.index.{mark}", f"{path}.index")
    return count


def normalise_folder(spark: SparkSession, source: str, target: str) -> int:
    """Normalise every archive of a folder, one task for each; returns the number of records."""
    store, path = _located(target)
    store.create_dir(path)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            names = [re.sub(r"(\.txt|\.warc)?\.gz$", "", uri.rsplit("/", 1)[-1]) for uri in batch["path"]]
            yield pd.DataFrame({"records": [normalise(a, f"{target}/{b}.warc.gz") for a, b in zip(batch["path"], names)]})

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(source).select("path")
    files = files.repartition(max(1, files.rdd.getNumPartitions() * 4))
    return files.mapInPandas(run, "records long").agg(F.sum("records")).first()[0] or 0


def _header(head: bytes, name: bytes) -> str | None:
    found = re.search(rb"\r\n" + name + rb":[ \t]*([^\r\n]*)", head, re.I)
    return found and found[1].decode()


def read_records(index: DataFrame) -> DataFrame:
    """Read records back by their offsets.

    Returns ``record_id``, ``record_type``, ``payload_digest``, ``payload_bytes`` (of the full
    payload, for revisits too), ``refers_to`` and ``payload`` (null for revisits).
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for archive, places in batch.groupby("archive"):
                store, path = _located(archive)
                with store.open_input_file(path) as file:
                    rows = []
                    for start, length in zip(places["start"], places["length"]):
                        file.seek(start)
                        head, _, block = gzip.decompress(file.read(length)).partition(b"\r\n\r\n")
                        http, _, payload = block[:-4].partition(b"\r\n\r\n")
                        kind = _header(head, b"WARC-Type")
                        rows.append((
                            _header(head, b"WARC-Record-ID"), kind,
                            (_header(head, b"WARC-Payload-Digest") or "").removeprefix("sha1:"),
                            int(_header(http, b"Content-Length")), _header(head, b"WARC-Refers-To"),
                            None if kind == "revisit" else payload.decode("utf-8", "replace"),
                        ))
                yield pd.DataFrame(rows, columns=names)

    schema = "record_id string, record_type string, payload_digest string, payload_bytes long, refers_to string, payload string"
    names = [column.split()[0] for column in schema.split(", ")]
    return (
        index.repartition("archive", F.floor(F.col("start") / (RECORDS_PER_READ * 1000)))
        .sortWithinPartitions("archive", "start")
        .mapInPandas(run, schema)
    )


def archive_pages(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Write pages to WARC archives in a new folder and return their index.

    Needs ``page_id``, ``url`` and ``html``; a null html counts as empty. Pages with equal payloads of
    at least ``least_bytes`` bytes are written once, by the smallest id; the
    others become revisits. ``folder/streams`` gets the whole-file streams and
    ``folder/archives`` the normalised archives with their indexes.
    """
    spark = pages.sparkSession
    write_streams(with_originals(pages, least_bytes), f"{folder}/streams")
    normalise_folder(spark, f"{folder}/streams", f"{folder}/archives")
    return spark.read.schema("archive string, start long, length long").option("pathGlobFilter", "*.index").json(
        f"{folder}/archives"
    )


def archived_pages(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Archive pages in the cluster's checkpoint folder and read them back.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to``.
    """
    spark = pages.sparkSession
    records = read_records(archive_pages(pages, shared_folder(spark, "warc"), least_bytes))
    kind = pages.schema["page_id"].dataType
    page = lambda column: F.nullif(F.regexp_extract(column, "<urn:page:(.*)>", 1), F.lit("none")).try_cast(kind)
    return records.select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page("refers_to").alias("refers_to"),
    )
