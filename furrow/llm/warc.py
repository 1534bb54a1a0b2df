"""Read and write web pages as WARC 1.1 archives, deduplicating identical payloads.

Each record is a separate gzip member, so it can be fetched using only the file, offset and length in an index entry.
"""

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from furrow.llm.expressions import optional_column, utf8_bytes
from furrow.llm.tasks import Batches
from furrow.scaling.joins import join_lookup, join_sparse_lookup
from furrow.storage import resolve_arrow_path, make_folder, scan_parquet

MIN_REVISIT_BYTES = 1_000
TARGET_FILE_BYTES = 256 * 1024 * 1024

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_READ_BYTES = 16 * 1024
_BUFFER_BYTES = 4 * 1024 * 1024
_END_OF_HEADERS = b"\r\n\r\n"
_MANIFEST_SCHEMA = "path string, records long, bytes long"
_RECORDS_SCHEMA = (
    "page_id long, url string, fetched_at string, record_type string, record_id string, payload_digest string,"
    " payload_bytes long, refers_to long, refers_to_record string, path string, offset long, length long"
)


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    file_bytes: int = TARGET_FILE_BYTES,
    compression_level: int = 1,
) -> DataFrame:
    """Write one WARC record per row of `page_id`, `url`, `html` and optional `fetched_at` to a new folder.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest ID is stored as a
    response and the others as revisits that refer to it. Null HTML becomes an empty payload, a null or empty URL
    becomes `about:blank`, and a missing timestamp defaults to the Unix epoch. Whitespace and control characters in
    URLs are escaped. Duplicate rows each get a record, and a row without an ID is always a response. Payloads are
    never truncated, other columns are ignored, and empty input produces no archive files.

    Returns the manifest, also stored under `manifest/`, with each file's `path`, `records` and `bytes`. It includes
    only files from committed Spark tasks, so readers should use the manifest instead of listing the folder.
    """
    spark = pages.sparkSession
    archive_dir = make_folder(spark, f"{folder}/files")
    captures = _build_captures(pages)
    is_dedup_candidate = (F.length("payload") >= min_revisit_bytes) & F.col(
        "page_id"
    ).isNotNull()
    latest = F.max(F.struct("page_id", "record_id", "url", "date"))
    originals = (
        captures.where(is_dedup_candidate)
        .groupBy("digest")
        .agg(latest.alias("original"), F.count("*").alias("copies"))
    )
    captures = join_sparse_lookup(
        captures, originals.where("copies > 1").drop("copies"), ["digest"]
    )
    original = F.when(F.col("original.page_id") != F.col("page_id"), F.col("original"))

    def write_partition(batches: Batches) -> Batches:
        records = (
            record.as_buffer() for batch in batches for record in batch["record"]
        )
        for first_record in records:
            path = f"{archive_dir}/{uuid.uuid4().hex}.warc.gz"
            filesystem, location = resolve_arrow_path(path)
            record_count = bytes_written = 0
            with filesystem.open_output_stream(
                location, compression=None, buffer_size=_BUFFER_BYTES
            ) as file:
                for record in chain([first_record], records):
                    record_count += 1
                    bytes_written += file.write(
                        zlib.compress(record, compression_level, _GZIP_WBITS)
                    )
                    if bytes_written >= file_bytes:
                        break
            yield pa.record_batch(
                {"path": [path], "records": [record_count], "bytes": [bytes_written]}
            )

    records = captures.withColumn("original", original).select(
        _serialise_record().alias("record")
    )
    records.mapInArrow(write_partition, _MANIFEST_SCHEMA).write.parquet(
        f"{folder}/manifest"
    )
    return scan_parquet(spark, [f"{folder}/manifest"], _MANIFEST_SCHEMA)


def read_records(files: DataFrame, with_payload: bool = False) -> DataFrame:
    """Return one row per response or revisit in the archives listed in `path`, streaming each file in one task.

    For a response, `payload_digest` and `payload_bytes` are computed from the payload. For a revisit, they come from
    the headers, and `refers_to` and `refers_to_record` hold the page ID and record ID of the original response. Other
    record types are skipped. A corrupt file fails the job with an error that includes its path.
    """
    schema = StructType.fromDDL(
        _RECORDS_SCHEMA + (", payload binary" if with_payload else "")
    )
    arrow_schema = to_arrow_schema(schema)

    def read_partition(batches: Batches) -> Batches:
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            rows, buffered_bytes = [], 0
            for offset, length, record in _iter_gzip_members(path):
                if row := _parse_record(record):
                    rows.append(
                        row | {"path": path, "offset": offset, "length": length}
                    )
                    buffered_bytes += len(record)
                if buffered_bytes >= _BUFFER_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                    rows, buffered_bytes = [], 0
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    paths = files.select("path")
    return paths.repartitionByRange(max(paths.count(), 1), "path").mapInArrow(
        read_partition, schema
    )


def read_pages(files: DataFrame) -> DataFrame:
    """Return each record's `page_id`, `url`, `fetched_at` and `html`, resolving revisits to their original payloads."""
    records = read_records(files, with_payload=True)
    responses = records.where("record_type = 'response'")
    revisits = read_records(files).where("record_type = 'revisit'")
    originals = join_sparse_lookup(
        responses,
        revisits.select("payload_digest").distinct(),
        ["payload_digest"],
        "left_semi",
    )
    resolved_revisits = join_lookup(
        revisits,
        originals.select("payload_digest", "payload").distinct(),
        ["payload_digest"],
    )
    html = F.col("payload").cast("string").alias("html")
    return responses.unionByName(resolved_revisits).select(
        "page_id", "url", "fetched_at", html
    )


def escape_url(url: Column) -> Column:
    """Percent-encode spaces and control characters so the URL is safe to use in a header or index line."""
    unsafe_pattern = r"[\x00-\x20\x7F]"

    def escape_char(char: Column) -> Column:
        return F.when(
            char.rlike(unsafe_pattern), F.format_string("%%%02X", F.ascii(char))
        ).otherwise(char)

    return F.when(
        url.rlike(unsafe_pattern),
        F.array_join(F.transform(F.split(url, ""), escape_char), ""),
    ).otherwise(url)


def _build_captures(pages: DataFrame) -> DataFrame:
    url = F.coalesce(
        F.nullif(F.col("url").cast("string"), F.lit("")), F.lit("about:blank")
    )
    captures = pages.select(
        F.col("page_id").cast("long"),
        escape_url(url).alias("url"),
        F.coalesce(_format_warc_date(pages), F.lit("1970-01-01T00:00:00Z")).alias(
            "date"
        ),
        utf8_bytes("html").alias("payload"),
        F.sha1(utf8_bytes("html")).alias("digest"),
    )
    record_hash = F.md5(F.concat_ws(" ", "page_id", "url", "date", "digest"))
    record_id = F.regexp_replace(
        record_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
    return captures.withColumn("record_id", record_id)


def _format_warc_date(pages: DataFrame) -> Column:
    """Format `fetched_at` as a WARC date with second precision. Timestamps without a time zone are treated as UTC."""
    timestamp = optional_column(pages, "fetched_at", "string").try_cast("timestamp_ntz")
    if ("fetched_at", "timestamp") in pages.dtypes:
        timestamp = F.expr(
            "timestampadd(SECOND, unix_seconds(fetched_at), TIMESTAMP_NTZ '1970-01-01 00:00:00')"
        )
    return F.concat(
        F.translate(F.substring(timestamp.cast("string"), 1, 19), " ", "T"), F.lit("Z")
    )


def _serialise_record() -> Column:
    """Serialise a capture as a revisit record if it has an `original`, or as a response record otherwise."""

    def build_header_block(first_line: str, headers: dict[str, Column]) -> Column:
        lines = (
            F.concat(F.lit(f"{name}: "), value.cast("string"))
            for name, value in headers.items()
        )
        return F.concat(
            F.concat_ws("\r\n", F.lit(first_line), *lines).cast("binary"),
            F.lit(_END_OF_HEADERS),
        )

    is_revisit = F.col("original").isNotNull()
    body = F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload"))
    http_headers = build_header_block(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": F.lit("text/html; charset=utf-8"),
            "Content-Length": F.length("payload"),
        },
    )
    warc_headers = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": F.col("date"),
        "WARC-Target-URI": F.col("url"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
        "WARC-Page-ID": F.col("page_id"),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.col("original.record_id"),
        "WARC-Refers-To-Target-URI": F.col("original.url"),
        "WARC-Refers-To-Date": F.col("original.date"),
        "WARC-Refers-To-Page-ID": F.col("original.page_id"),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.length(http_headers) + F.length(body),
    }
    return F.concat(
        build_header_block("WARC/1.1", warc_headers),
        http_headers,
        body,
        F.lit(_END_OF_HEADERS),
    )


def _iter_gzip_members(path: str) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each gzip member in a file."""
    filesystem, location = resolve_arrow_path(path)
    with filesystem.open_input_stream(
        location, compression=None, buffer_size=_BUFFER_BYTES
    ) as file:
        offset, pending = 0, b""
        while pending := pending or file.read(_READ_BYTES):
            decompressor, chunks, length = zlib.decompressobj(_GZIP_WBITS), [], 0
            try:
                while not decompressor.eof:
                    if not (pending := pending or file.read(_READ_BYTES)):
                        raise zlib.error("the file ends inside a record")
                    chunks.append(decompressor.decompress(pending))
                    length += len(pending) - len(decompressor.unused_data)
                    pending = decompressor.unused_data
            except zlib.error as error:
                raise ValueError(
                    f"{path} is damaged at offset {offset}: {error}"
                ) from error
            yield offset, length, b"".join(chunks)
            offset += length


def _split_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a message into its headers, keyed by lowercase name, and its body."""
    header_block, _, body = message.partition(_END_OF_HEADERS)
    fields = (
        line.partition(":")
        for line in header_block.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip(" \t") for name, _, value in fields}, body


def _parse_record(record: bytes) -> dict | None:
    def parse_int(text: str | None) -> int | None:
        return int(text) if text and text.removeprefix("-").isdecimal() else None

    warc_headers, body = _split_headers(record)
    if warc_headers.get("warc-type") not in ("response", "revisit"):
        return None
    http_headers, payload = _split_headers(body[: int(warc_headers["content-length"])])
    if warc_headers["warc-type"] == "response":
        digest = hashlib.sha1(payload).hexdigest()
        payload_bytes = len(payload)
    else:
        raw_digest = warc_headers.get("warc-payload-digest", "").partition(":")[2]
        digest = (
            base64.b32decode(raw_digest, casefold=True).hex()
            if len(raw_digest) == 32
            else raw_digest.lower() or None
        )
        payload_bytes = parse_int(http_headers.get("content-length"))
        payload = None
    return {
        "page_id": parse_int(warc_headers.get("warc-page-id")),
        "url": warc_headers.get("warc-target-uri"),
        "fetched_at": warc_headers.get("warc-date"),
        "record_type": warc_headers["warc-type"],
        "record_id": warc_headers.get("warc-record-id"),
        "payload_digest": digest,
        "payload_bytes": payload_bytes,
        "refers_to": parse_int(warc_headers.get("warc-refers-to-page-id")),
        "refers_to_record": warc_headers.get("warc-refers-to"),
        "payload": payload,
    }
