"""Test WARC archives: lossless round trips, the file format and random access to records."""

import hashlib
import io
import random
from pathlib import Path

import pytest
import zstandard

from civitide.llm import seekable, warc
from tests.llm.corpus import documents, random_text
from tests.support import frame, records, to_sorted_tuples, utc

PAGES_SCHEMA = "page_id bigint, url string, html string"
CAPTURE_TIME = utc("2024-01-16 17:00")


def test_seekable_file_is_valid_zstd_stream():
    items = [random.Random(n).randbytes(40 * n) for n in range(1, 30)]
    buffer = io.BytesIO()
    writer = seekable.Writer(buffer, 1000)
    locations = [writer.append(item) for item in items]
    writer.finish()

    reader = seekable.Reader(buffer)
    for item, (frame_index, offset) in zip(items, locations):
        assert reader.frame(frame_index)[offset : offset + len(item)] == item
    stream = zstandard.ZstdDecompressor().stream_reader(
        buffer.getvalue(), read_across_frames=True
    )
    assert stream.read() == b"".join(items)
    with pytest.raises(ValueError, match="no seek table"):
        seekable.Reader(io.BytesIO(buffer.getvalue()[:-3]))


def test_pages_round_trip_and_duplicates_become_revisit_records(spark, tmp_path):
    body = "é" * 50
    long_body = random_text(random.Random(1), 300_000)
    header_like_body = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    rows = [(5, "http://a/", body), (3, "http://b/", body), (None, "http://c/", body)]
    rows += [
        (6, None, None),
        (7, "", ""),
        (8, "http://d/", "x" * 99),
        (9, "http://d/", "x" * 99),
    ]
    rows += [
        (10, "http://e/a b\r\nX: y", header_like_body),
        (11, "http://f/", long_body),
        rows[0],
    ]
    archive_dir = str(tmp_path / "an archive")
    warc.write_archive(documents(spark, rows, PAGES_SCHEMA), archive_dir, CAPTURE_TIME)

    actual = records(warc.read_archive(spark, archive_dir))
    records_by_page = {record["page_id"]: record for record in actual}
    payloads = {record["record_id"]: record["payload"] for record in actual}
    assert len(actual) == len(rows)
    for page_id, _, html in rows:
        record, payload = records_by_page[page_id], (html or "").encode()
        assert record["record_type"] == (
            "revisit" if page_id in (5, None) else "response"
        )
        assert payloads[record["refers_to"] or record["record_id"]] == payload
        assert record["payload_digest"] == hashlib.sha256(payload).hexdigest()
        assert record["date"] == "2024-01-16T17:00:00Z"
    assert records_by_page[5]["refers_to"] == records_by_page[3]["record_id"]
    assert records_by_page[6]["url"] == records_by_page[7]["url"] == "about:blank"
    assert records_by_page[10]["url"] == "http://e/a%20b%0D%0AX:%20y"


def test_single_record_lookup_skips_other_frames(spark, tmp_path):
    rng = random.Random(2)
    rows = [
        (page_id, f"http://site.example/{page_id}", random_text(rng, 50))
        for page_id in range(200)
    ]
    pages_df = documents(spark, rows, PAGES_SCHEMA)
    warc.write_archive(
        pages_df, str(tmp_path), CAPTURE_TIME, frame_bytes=3000, bundle_bytes=8000
    )
    index = records(warc.read_index(spark, str(tmp_path)))
    assert len({entry["bundle"] for entry in index}) > 3
    target_entry = next(
        entry for entry in index if entry["frame"] > 0 and entry["offset"] > 0
    )

    # Deliberately corrupt the first frame of every bundle so that it cannot be read.
    for bundle in Path(tmp_path, "bundles").iterdir():
        bundle.write_bytes(bytes(40) + bundle.read_bytes()[40:])
    ids_df = frame(spark, "record_id string", [(target_entry["record_id"],)])
    result_df = warc.read_archive(spark, str(tmp_path), ids_df)
    assert to_sorted_tuples(result_df, "page_id", "url", "string(payload)") == [
        rows[target_entry["page_id"]]
    ]


def test_empty_table_produces_empty_archive(spark, tmp_path):
    warc.write_archive(documents(spark, [], PAGES_SCHEMA), str(tmp_path), CAPTURE_TIME)
    assert warc.read_archive(spark, str(tmp_path)).isEmpty()
