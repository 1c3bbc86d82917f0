"""Web archives: WARC 1.1 records in seekable Zstandard bundles, with a lookup index.

An archive is a folder with ``bundles/*.warc.zst`` and the Parquet table ``index``. Tasks write
bundles under new random names and Spark commits the index, so a bundle is visible to readers only
if the task that wrote it succeeded. The folder may be on any file system that PyArrow supports.
"""

import hashlib
import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from civitide import files
from civitide.llm.arrays import slice_batches
from civitide.llm.frames import (
    MAX_ID,
    PersistFn,
    quoted_col,
    non_null_id,
    get_shuffle_partitions,
    steps,
    text_or_empty,
)
from civitide.llm.seekable import Reader, Writer
from civitide.operators.joins import salted_group_totals, salt

_INDEX_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "bundle": pa.string(),
        "frame": pa.int32(),
        "offset": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "payload_digest": pa.string(),
        "refers_to": pa.string(),
        "payload": pa.binary(),
    }
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
_DOUBLE_CRLF = b"\r\n\r\n"
_PLACEHOLDER_URL = "about:blank"
_BYTES_PER_BATCH = 2**23


def write_archive(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = 100,
    frame_bytes: int = 2**18,
    bundle_bytes: int = 2**30,
) -> None:
    """Write a new archive with one record per row of ``page_id``, ``url`` and ``html``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id
    is a ``response``, and the others are ``revisit`` records that refer to it and hold no payload.
    Frames roll over at ``frame_bytes`` uncompressed, and bundles at ``bundle_bytes`` compressed.

    Null html becomes an empty payload. A null or empty URL becomes ``about:blank``; spaces and
    control characters in URLs are percent-encoded. Null ids sort last, and ties are broken by
    record id. Duplicate rows are each written under the same record id. Other columns are
    ignored, and empty input produces an empty archive.
    """
    spark = pages.sparkSession
    rows = pages.select(
        non_null_id("page_id").alias("page_id"),
        F.coalesce(
            F.nullif(F.make_valid_utf8(quoted_col("url")), F.lit("")),
            F.lit(_PLACEHOLDER_URL),
        ),
        text_or_empty("html").cast("binary"),
    ).toDF("page_id", "url", "payload")
    rows = rows.withColumn("digest", F.unhex(F.sha2("payload", 256)))
    record_key = F.concat_ws(" ", "page_id", F.hex("digest"), "url")
    rows = rows.withColumn(
        "record", F.unhex(F.substring(F.sha2(record_key, 256), 1, 32))
    )

    date = captured_at.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    write = partial(
        _write_bundles, _bundles_uri(spark, folder), date, frame_bytes, bundle_bytes
    )
    with steps(spark) as persist:
        revisits = _find_revisits(
            rows.where(F.length("payload") >= min_revisit_bytes), persist
        )
        records = rows.join(revisits, "record", "left")
        records.mapInArrow(write, from_arrow_schema(_INDEX_SCHEMA)).write.parquet(
            f"{folder}/index"
        )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read each record's ``record_id``, ``page_id``, ``bundle``, ``frame`` and ``offset``."""
    return spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
        f"{files.escape_glob(folder)}/index"
    )


def read_archive(
    spark: SparkSession, folder: str, lookup_keys: DataFrame | None = None
) -> DataFrame:
    """Read all records, or only those whose index rows match ``lookup_keys`` on its columns.

    Only frames containing a requested record are read, each once. A response's payload is verified
    against its digest. A revisit's payload is null; ``refers_to`` identifies the record storing it.
    """
    index = read_index(spark, folder)
    if lookup_keys is not None:
        index = index.join(lookup_keys, lookup_keys.columns, "left_semi")
    locations = index.select("bundle", "frame", "offset")
    read = partial(_read_records, _bundles_uri(spark, folder))
    return (
        locations.repartition(get_shuffle_partitions(locations), "bundle", "frame")
        .sortWithinPartitions("bundle", "frame", "offset")
        .mapInArrow(read, from_arrow_schema(_RECORD_SCHEMA))
    )


def _find_revisits(rows: DataFrame, persist: PersistFn) -> DataFrame:
    """Return each ``record`` with a duplicate payload, and the ``original`` that stores it."""
    keys = persist(rows.select("digest", "page_id", "record", salt("record")))
    originals = salted_group_totals(
        keys,
        "digest",
        original=F.min(F.struct("page_id", "record"))["record"],
        rows=F.count("*"),
    )
    duplicates = keys.join(originals.where("rows > 1"), ["digest", "salt"])
    return persist(
        duplicates.where("record <> original").select("record", "original").distinct()
    )


def _bundles_uri(spark: SparkSession, folder: str) -> str:
    return quote(files.qualify_path(spark, f"{folder}/bundles"), safe=":/@")


def _record_id(record_hash: bytes) -> str:
    return uuid.UUID(bytes=record_hash, version=4).urn


def _serialize_record(row: dict, date: str) -> bytes:
    fields = {
        "WARC-Type": "revisit" if row["original"] else "response",
        "WARC-Record-ID": f"<{_record_id(row['record'])}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(
            r"[\x00-\x20\x7f]", lambda match: quote(match[0]), row["url"]
        ),
        "WARC-Payload-Digest": f"sha256:{row['digest'].hex()}",
    }
    if row["page_id"] != MAX_ID:
        fields["Page-ID"] = row["page_id"]
    block = _HTTP_HEADER_TEMPLATE % len(row["payload"]) + _DOUBLE_CRLF
    if row["original"]:
        fields["WARC-Refers-To"] = f"<{_record_id(row['original'])}>"
        fields["WARC-Profile"] = _REVISIT_PROFILE
    else:
        block += row["payload"]
    fields |= {
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    return header.encode() + _DOUBLE_CRLF + block + _DOUBLE_CRLF


def _parse_record(frame: bytes, offset: int) -> dict:
    header_end = frame.index(_DOUBLE_CRLF, offset)
    fields = dict(
        line.split(": ", 1)
        for line in frame[offset:header_end].decode().split("\r\n")[1:]
    )
    start = header_end + len(_DOUBLE_CRLF)
    record = {
        "record_id": fields["WARC-Record-ID"].strip("<>"),
        "record_type": fields["WARC-Type"],
        "page_id": int(fields["Page-ID"]) if "Page-ID" in fields else None,
        "url": fields["WARC-Target-URI"],
        "date": fields["WARC-Date"],
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha256:"),
    }
    if record["record_type"] == "revisit":
        return record | {"refers_to": fields["WARC-Refers-To"].strip("<>")}
    payload = frame[start : start + int(fields["Content-Length"])].partition(
        _DOUBLE_CRLF
    )[2]
    if hashlib.sha256(payload).hexdigest() != record["payload_digest"]:
        raise ValueError(
            f"The payload of {record['record_id']} does not match its digest."
        )
    return record | {"payload": payload}


def _write_bundles(
    uri: str,
    date: str,
    frame_bytes: int,
    bundle_bytes: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Write a partition's rows as bundles, yielding each bundle's index rows once it is closed."""
    fs, folder = FileSystem.from_uri(uri)
    rows = chain.from_iterable(
        batch.to_pylist() for batch in slice_batches(batches, "payload")
    )
    for first_row in rows:
        bundle_name = f"{uuid.uuid4().hex}.warc.zst"
        index_rows = []
        fs.create_dir(folder)
        with fs.open_output_stream(f"{folder}/{bundle_name}", compression=None) as file:
            writer = Writer(file, frame_bytes)
            for row in chain([first_row], rows):
                page_id = None if row["page_id"] == MAX_ID else row["page_id"]
                location = writer.append(_serialize_record(row, date))
                index_rows.append(
                    (_record_id(row["record"]), page_id, bundle_name, *location)
                )
                if writer.size >= bundle_bytes or len(index_rows) >= 2**18:
                    break
            writer.finish()
        yield pa.record_batch(list(zip(*index_rows)), schema=_INDEX_SCHEMA)


def _read_records(
    uri: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, folder = FileSystem.from_uri(uri)
    locations = chain.from_iterable(batch.to_pylist() for batch in batches)
    records, batch_bytes = [], 0
    for bundle, bundle_locations in groupby(locations, itemgetter("bundle")):
        with fs.open_input_file(f"{folder}/{bundle}") as file:
            reader = Reader(file)
            for frame_index, frame_locations in groupby(
                bundle_locations, itemgetter("frame")
            ):
                frame = reader.frame(frame_index)
                records += [
                    _parse_record(frame, location["offset"])
                    for location in frame_locations
                ]
                batch_bytes += len(frame)
                if batch_bytes >= _BYTES_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)
                    records, batch_bytes = [], 0
    if records:
        yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)
