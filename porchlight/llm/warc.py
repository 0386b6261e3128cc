"""Read, write and parse web archive (WARC, ISO 28500) records.

A *record* is a binary value: the version line, header fields, a blank line and the content block.
"""

import gzip
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from contextlib import suppress
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    isnotnull,
    lit,
    lower,
    make_valid_utf8,
    nullif,
    octet_length,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    substr,
    substring_index,
    trim,
    when,
)

from porchlight.session import enable_pickle_by_value

CRLF = "\r\n"
_HEADER_TERMINATOR = CRLF * 2
_CONTENT_LENGTH_PATTERN = re.compile(
    rb"^content-length:[ \t]*(\d{1,10})\s", re.IGNORECASE | re.MULTILINE
)
_CHUNK_BYTES = 4 << 20
_FILE_URI_PATTERN = re.compile(r"([^:/]+):(?://([^/]*))?(/.*)", re.DOTALL)
_URL_PATTERN = r"^([A-Za-z][A-Za-z0-9+.-]*)://(?:[^/?#]*@)?([^/?#]+)([^?#]*)\??([^#]*)"


def read_warc(spark: SparkSession, path: str, *, streamed: bool = True) -> DataFrame:
    """Read plain or gzipped WARC files into ``(path, record)`` rows, using one task per file.

    Spark lists the files and tasks stream them through PyArrow, so memory use scales with the
    largest record rather than the file. For a filesystem that only Spark can open, disable
    ``streamed``: each file is then loaded fully into memory and is limited to 2 GB.

    Bytes between records are skipped, and a truncated file yields the records before the
    truncation. Filesystem errors still fail the task.
    """
    enable_pickle_by_value()
    files = spark.read.format("binaryFile").load(path)
    inputs = files.select("path") if streamed else files.select("path", "content")
    return inputs.mapInArrow(_split_files, "path string, record binary")


def write_warc(records: DataFrame, path: str) -> None:
    """Write the ``record`` column to a new directory, as one gzipped archive per partition."""
    lines = records.filter(isnotnull("record")).select(col("record").cast("string"))
    lines.write.text(path, compression="gzip", lineSep=_HEADER_TERMINATOR)


def format_message(
    first_line: str, fields: Mapping[str, Column], body: Column
) -> Column:
    """Build a binary HTTP message or WARC record, omitting header fields with null values."""
    lines = (
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    )
    headers = concat(concat_ws(CRLF, lit(first_line), *lines), lit(_HEADER_TERMINATOR))
    return concat(headers.cast("binary"), body.cast("binary"))


def format_record(fields: Mapping[str, Column], block: Column) -> Column:
    """Build a WARC record from header fields and a binary ``block``, adding ``Content-Length``."""
    return format_message(
        "WARC/1.1", {**fields, "Content-Length": octet_length(block)}, block
    )


def parse_records(records: DataFrame) -> DataFrame:
    """Parse each ``record`` into columns. Missing or malformed fields are null; no row is dropped.

    ``http_head`` holds the status line and headers of the HTTP response in the content block, and
    ``payload`` holds the response body.
    """
    raw = col("record").cast("string")
    all_headers = substring_index(raw, _HEADER_TERMINATOR, 2)
    parts = records.select(
        "record",
        substring_index(raw, _HEADER_TERMINATOR, 1).alias("warc_head"),
        substring_index(all_headers, _HEADER_TERMINATOR, -1).alias("http_head"),
    )
    warc_bytes, http_bytes = (
        octet_length(column) + 4 for column in ("warc_head", "http_head")
    )
    parts = parts.select(
        _unfold_headers("warc_head", "WARC/").alias("warc"),
        _unfold_headers("http_head", "HTTP/").alias("http_head"),
        http_bytes.alias("http_bytes"),
        substr("record", warc_bytes + http_bytes + 1).alias("rest"),
    )
    block_bytes = field("warc", "Content-Length").try_cast("int")
    payload_bytes = block_bytes.cast("long") - col("http_bytes")
    is_truncated = coalesce(octet_length("rest") < payload_bytes, lit(True))
    return parts.select(
        field("warc", "WARC-Record-ID").alias("record_id"),
        lower(field("warc", "WARC-Type")).alias("record_type"),
        btrim(field("warc", "WARC-Target-URI"), lit("<>")).alias("url"),
        field("warc", "WARC-Date").try_cast("timestamp").alias("captured_at"),
        field("warc", "WARC-Profile").alias("profile"),
        field("warc", "WARC-Refers-To").alias("refers_to"),
        field("warc", "WARC-Payload-Digest").alias("payload_digest"),
        (isnotnull(field("warc", "WARC-Truncated")) | is_truncated).alias("truncated"),
        regexp_extract("http_head", r"^HTTP/\S+ +(\d{3})", 1)
        .try_cast("int")
        .alias("status"),
        "http_head",
        when(
            isnotnull("http_head"),
            substr("rest", lit(1), payload_bytes.try_cast("int")),
        ).alias("payload"),
    )


def field(headers: Column | str, name: str) -> Column:
    """Extract the first value of header ``name`` (case-insensitive), or null if absent or empty."""
    value = regexp_extract(headers, rf"(?i)\n{re.escape(name)}:([^\r\n]*)", 1)
    return nullif(btrim(value, lit(" \t")), lit(""))


def canonical_url(url: Column | str) -> Column:
    """Return the canonical form of a URL, or null if it is not an absolute URL.

    The scheme and host are lowercased and query parameters are sorted. User info, default port,
    fragment and ``utm_`` parameters are dropped, and an empty path becomes ``/``.
    """
    scheme, host, path, query = (
        regexp_extract(trim(url), _URL_PATTERN, group) for group in range(1, 5)
    )
    origin = lower(concat(nullif(scheme, lit("")), lit("://"), host))
    parameters = F.filter(
        split(query, "&"), lambda param: (param != "") & ~param.startswith("utm_")
    )
    return concat(
        regexp_replace(origin, r"^(?:(http:.*):80|(https:.*):443)$", "$1$2"),
        regexp_replace(path, "^$", "/"),
        regexp_replace(array_join(sort_array(parameters), "&"), "^(?=.)", "?"),
    )


def _unfold_headers(column: str, prefix: str) -> Column:
    """Unfold header continuation lines. Return null unless the headers start with ``prefix``."""
    unfolded = regexp_replace(make_valid_utf8(column), r"\r\n[ \t]+", " ")
    return when(col(column).startswith(prefix), unfolded)


def _split_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        has_content = "content" in batch.column_names
        for row, path in enumerate(batch["path"].to_pylist()):
            file = (
                pa.BufferReader(batch["content"][row].as_buffer())
                if has_content
                else _open(path)
            )
            with file:
                for records in _batch_records(_read_records(file)):
                    yield pa.record_batch(
                        {"path": [path] * len(records), "record": records}
                    )


def _open(path: str) -> pa.NativeFile:
    """Open a file from a path listed by Spark, which is not percent-encoded."""
    scheme, authority, raw_path = _FILE_URI_PATTERN.fullmatch(path).groups("")
    scheme = "s3" if scheme in ("s3a", "s3n") else scheme
    filesystem, fs_path = FileSystem.from_uri(
        f"{scheme}://{authority}{quote(raw_path)}"
    )
    return filesystem.open_input_stream(fs_path, compression=None)


def _batch_records(records: Iterator[bytes]) -> Iterator[list[bytes]]:
    batch, batch_bytes = [], 0
    for record in records:
        batch.append(record)
        batch_bytes += len(record)
        if batch_bytes >= _CHUNK_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def _read_records(file: pa.NativeFile) -> Iterator[bytes]:
    stream = io.BufferedReader(file, _CHUNK_BYTES)
    if stream.peek(2).startswith(b"\x1f\x8b"):
        stream = gzip.GzipFile(fileobj=stream, mode="rb")
    with suppress(EOFError, gzip.BadGzipFile, zlib.error):
        while headers := stream.readline(_CHUNK_BYTES):
            if not headers.startswith(b"WARC/"):
                continue
            while (line := stream.readline()).strip():
                headers += line
            if length_match := _CONTENT_LENGTH_PATTERN.search(headers):
                block = stream.read(int(length_match[1]))
                if len(block) == int(length_match[1]):
                    yield headers + line + block
