"""Write and read web archives (WARC 1.1), and make compressed archives splittable.

An archive gzipped as a single stream can only be read sequentially. The normaliser decompresses it
once, recompresses each record as a separate gzip member, and writes the member offsets to a
sidecar index. The result is still a standard ``.warc.gz``, but it supports random access, so Spark
can split one archive across many tasks or skip most of it.
"""

import gzip
import io
import itertools
import json
import re
import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import partial
from operator import itemgetter
from typing import BinaryIO
from urllib.parse import quote

import xxhash
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.llm.rows import let
from starsift.scratch import DROP_SHUFFLE_FILES, ScratchSpace
from starsift.session import temporary_settings
from starsift.sources.files import Files
from starsift.workers import map_rows

INDEX_SUFFIX = ".index.jsonl"
INDEX_SCHEMA = (
    "file string, offset long, length long, record_type string, target_uri string"
)
# The standard WARC profile URI for a revisit whose payload is identical to an earlier one.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# The base32 alphabets used by Spark's conv and by RFC 4648.
_CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

_RECORD_END = "\r\n\r\n"
_GZIP_WBITS = 31
_COPY_BUFFER_BYTES = 1 << 20
_SPLIT_BYTES = 1 << 20
_TASK_BYTES = 128 << 20
_REPORT_SCHEMA = "source string, file string, n_records long, error string"
_RECORD_SCHEMA = (
    "file string, offset long, headers map<string, string>, "
    "http_headers map<string, string>, payload binary"
)


def payload_digest(payload: Column | str) -> Column:
    """Return the payload's SHA-1 digest in upper-case base32, following WARC convention."""

    def to_base32(hex_digits: Column) -> Column:
        chunks = (
            F.conv(F.substring(hex_digits, start, 10), 16, 32)
            for start in (1, 11, 21, 31)
        )
        return F.concat(*(F.lpad(chunk, 8, "0") for chunk in chunks))

    digits = let(F.sha1(payload), to_base32)
    return F.translate(digits, _CONV_DIGITS, _BASE32_DIGITS)


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    date: datetime | None = None,
) -> None:
    """Write one record per ``(page_id, url, html)`` row to gzipped files in a new folder.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is
    written as a response and the others as revisits, which refer to it and store no payload.

    Null html becomes an empty payload. A null or empty url is replaced by the record id, and line
    breaks in a url are percent-encoded. Null ids sort last, and rows tied for the smallest id are
    all responses. Other columns are ignored. Empty input produces an archive with no records.
    """
    payload = F.coalesce("html", F.lit(""))
    pages = pages.select(
        "page_id",
        "url",
        payload.alias("payload"),
        F.unhex(F.sha2(payload, 256)).alias("content"),
    )
    with ScratchSpace(pages.sparkSession, "warc") as scratch:
        originals = scratch.save(
            pages.filter(F.octet_length("payload") >= min_revisit_bytes)
            .groupBy("content")
            .agg(F.min("page_id").alias("original"), F.count("*").alias("n_pages"))
            .filter("n_pages > 1")
        )
        records = (
            pages.join(originals.lookup, "content", "left")
            .withColumn("digest", payload_digest("payload"))
            .select(_format_record(date or datetime.now(UTC)))
        )
        with temporary_settings(pages.sparkSession, DROP_SHUFFLE_FILES):
            writer = records.write.option("zlib.compress.level", "BEST_SPEED")
            writer.text(folder, compression="gzip", lineSep=_RECORD_END)


def normalise_archives(
    spark: SparkSession, source: str, folder: str, level: int = 4, strict: bool = True
) -> DataFrame:
    """Rewrite the gzipped archives at ``source`` into ``folder``, each with a sidecar index.

    Each archive is streamed by one task through a small buffer, regardless of record size. The
    uncompressed bytes of each record are preserved. Files are committed atomically, the index
    last, and their names depend only on the source path, so retries are idempotent.

    Returns ``(source, file, n_records, error)`` for each archive. With ``strict``, a corrupt or
    truncated archive fails the job. Otherwise, the records before the corruption are indexed and
    ``error`` describes the failure.
    """
    archives = spark.read.format("binaryFile").load(source).select("path")
    normalise = partial(
        _normalise_partition, Files(spark).qualified(folder), level, strict
    )
    report = map_rows(archives, normalise, _REPORT_SCHEMA)
    with ScratchSpace(spark, "warc") as scratch:
        return scratch.keep(scratch.save(report)).rows


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the sidecar indexes in a folder of normalised archives, one row per record."""
    return spark.read.json(
        folder, INDEX_SCHEMA, mode="FAILFAST", pathGlobFilter=f"*{INDEX_SUFFIX}"
    )


def read_records(
    spark: SparkSession, folder: str, predicate: Column | str = "true"
) -> DataFrame:
    """Read only the records whose index entries match ``predicate``.

    ``headers`` and ``http_headers`` have lower-case keys. ``payload`` is the HTTP body, or the
    whole content block if the record is not an HTTP message.
    """
    entries = (
        read_index(spark, folder).filter(predicate).select("file", "offset", "length")
    )
    # By default, Spark would size partitions by the index rather than by the records it points to.
    n_bytes = entries.agg(F.zeroifnull(F.sum("length"))).first()[0]
    n_partitions = max(spark.sparkContext.defaultParallelism, n_bytes // _TASK_BYTES)
    split_id = F.floor(F.col("offset") / _SPLIT_BYTES)
    byte_ranges = entries.repartition(
        n_partitions, "file", split_id
    ).sortWithinPartitions("file", "offset")
    read_partition = partial(_read_gzip_members, Files(spark).qualified(folder))
    return map_rows(byte_ranges, read_partition, _RECORD_SCHEMA, batch_rows=128)


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Read the pages written by :func:`write_archives` from normalised archives.

    ``payload_bytes`` and ``payload_digest`` describe the full payload. They are computed for a
    response and taken from the headers for a revisit. A revisit has a null ``payload``, and
    ``refers_to`` holds the id of its original page.
    """
    get_header = F.col("headers").getItem
    is_response = get_header("warc-type") == "response"
    payload = F.when(is_response, F.col("payload"))
    recorded_bytes = F.col("http_headers")["content-length"].cast("long")
    recorded_digest = F.substring_index(get_header("warc-payload-digest"), ":", -1)
    return read_records(spark, folder, "record_type IN ('response', 'revisit')").select(
        _parse_page_id(get_header("warc-record-id")).alias("page_id"),
        get_header("warc-target-uri").alias("url"),
        payload.alias("payload"),
        F.coalesce(F.length(payload), recorded_bytes).alias("payload_bytes"),
        F.coalesce(payload_digest(payload), recorded_digest).alias("payload_digest"),
        get_header("warc-type").alias("record_type"),
        _parse_page_id(get_header("warc-refers-to")).alias("refers_to"),
    )


def _format_record_id(id_col: str) -> Column:
    return F.format_string("urn:page:%s:%s", id_col, "digest")


def _parse_page_id(record_id: Column) -> Column:
    return F.split_part(record_id, F.lit(":"), F.lit(3)).try_cast("long")


def _format_record(date: datetime) -> Column:
    """Serialise a page as a WARC record, without the trailing record separator."""
    is_revisit = F.isnotnull("original") & ~F.col("page_id").eqNullSafe(
        F.col("original")
    )
    body = F.when(is_revisit, "").otherwise(F.col("payload"))
    http_headers = F.format_string(
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %s\r\n\r\n",
        F.octet_length("payload"),
    )
    url = F.regexp_replace(F.regexp_replace("url", "\r", "%0D"), "\n", "%0A")
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.concat(
            F.lit("<"), _format_record_id("page_id"), F.lit(">")
        ),
        "WARC-Date": F.lit(f"{date.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": F.coalesce(
            F.nullif(url, F.lit("")), _format_record_id("page_id")
        ),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": F.when(
            is_revisit, F.concat(F.lit("<"), _format_record_id("original"), F.lit(">"))
        ),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": (F.octet_length(http_headers) + F.octet_length(body)).cast(
            "string"
        ),
    }
    lines = (F.concat(F.lit(f"{name}: "), value) for name, value in fields.items())
    warc_headers = F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines)
    return F.concat(warc_headers, F.lit("\r\n\r\n"), http_headers, body)


def _normalise_partition(
    folder: str, level: int, strict: bool, rows: Iterator[tuple]
) -> Iterator[tuple]:
    for (source,) in rows:
        stem = source.rpartition("/")[2].partition(".")[0]
        name = f"{stem}-{xxhash.xxh3_64_hexdigest(source.encode())}.warc.gz"
        n_records, error = 0, None
        fs, path = _resolve_filesystem(source)
        with (
            fs.open_input_stream(
                path, compression=None, buffer_size=_COPY_BUFFER_BYTES
            ) as compressed,
            _open_atomic_output(f"{folder}/{name}{INDEX_SUFFIX}") as index,
            _open_atomic_output(f"{folder}/{name}") as archive,
        ):
            try:
                for entry in _recompress_records(
                    gzip.GzipFile(fileobj=compressed, mode="rb"), archive, level
                ):
                    index.write(json.dumps({"file": name, **entry}).encode() + b"\n")
                    n_records += 1
            except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as exc:
                error = f"{source} is damaged after {n_records} records: {exc}"
                if strict:
                    raise ValueError(error) from exc
        yield source, name, n_records, error


def _recompress_records(
    stream: BinaryIO, archive: BinaryIO, level: int
) -> Iterator[dict]:
    """Copy each record of ``stream`` to a gzip member of ``archive`` and yield its index entry."""
    offset = 0
    while version := stream.readline(_COPY_BUFFER_BYTES):
        if not version.strip():
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError(f"expected a record, found {version[:40]!r}")
        headers, raw_headers = _read_headers(stream)
        if not headers.get("content-length", "").isdecimal():
            raise ValueError("a record has no valid Content-Length")
        compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
        length = 0
        pending = version + raw_headers
        remaining = int(headers["content-length"])
        while remaining:
            read_size = min(remaining, _COPY_BUFFER_BYTES)
            if len(chunk := stream.read(read_size)) < read_size:
                raise EOFError("the last record is cut short")
            length += archive.write(compressor.compress(pending + chunk))
            pending, remaining = b"", remaining - read_size
        length += archive.write(
            compressor.compress(pending + _RECORD_END.encode()) + compressor.flush()
        )
        yield {
            "offset": offset,
            "length": length,
            "record_type": headers.get("warc-type"),
            "target_uri": headers.get("warc-target-uri"),
        }
        offset += length


def _read_headers(stream: BinaryIO) -> tuple[dict[str, str], bytes]:
    """Read through the next blank line; return the headers by lower-case name and as raw bytes."""
    raw_headers = bytearray()
    while (line := stream.readline(_COPY_BUFFER_BYTES)).strip(b"\r\n"):
        raw_headers += line
        if len(raw_headers) > 16 * _COPY_BUFFER_BYTES:
            raise ValueError("a header does not end")
    unfolded = re.sub(r"\r?\n[ \t]+", " ", raw_headers.decode(errors="replace"))
    fields = (field.partition(":") for field in unfolded.split("\n") if field)
    return {name.lower(): value.strip(" \t\r") for name, _, value in fields}, bytes(
        raw_headers + line
    )


def _read_gzip_members(folder: str, rows: Iterator[tuple]) -> Iterator[tuple]:
    for name, byte_ranges in itertools.groupby(rows, itemgetter(0)):
        fs, path = _resolve_filesystem(f"{folder}/{name}")
        with fs.open_input_file(path) as file:
            start, buffer = 0, b""
            for _, offset, length in byte_ranges:
                if offset + length > start + len(buffer):
                    start, buffer = offset, file.read_at(
                        max(length, _SPLIT_BYTES), offset
                    )
                member = buffer[offset - start : offset - start + length]
                yield name, offset, *_parse_record(zlib.decompress(member, _GZIP_WBITS))


def _parse_record(record: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    stream = io.BytesIO(record[: -len(_RECORD_END)])
    stream.readline()
    headers = _read_headers(stream)[0]
    http_headers = {}
    if headers.get("content-type", "").startswith("application/http"):
        stream.readline()
        http_headers = _read_headers(stream)[0]
    return headers, http_headers, stream.read()


@contextmanager
def _open_atomic_output(location: str) -> Iterator[BinaryIO]:
    """Open a hidden temporary file for writing and move it to ``location`` on success."""
    fs, path = _resolve_filesystem(location)
    parent = path.rpartition("/")[0]
    temp_path = f"{parent}/.{uuid.uuid4().hex}.draft"
    fs.create_dir(parent)
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_COPY_BUFFER_BYTES
    ) as stream:
        yield stream
    fs.move(temp_path, path)


def _resolve_filesystem(location: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow filesystem and path."""
    scheme, host, path = re.fullmatch(r"(\w+):(?://([^/]*))?(.*)", location).groups("")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{host}{quote(path)}"
    )
