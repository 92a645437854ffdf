"""Round-trip tests for WARC archives. The pages and the file corruption are synthetic."""

from __future__ import annotations

import gzip
import hashlib
import re
from datetime import datetime, timezone

import pytest
from pyspark.errors import AnalysisException, PythonException

from revlake.llm import WarcArchive, queries
from revlake.llm.kernels.warc_files import coalesce
from tests.llm.support import run_reference_sql, table, with_clashing_columns
from tests.support.compare import assert_same_rows

JUST_ENOUGH, TOO_SMALL = "é" * 500, "x" * 999
PAGES = [
    *(
        (page_id, f"http://mirror.test/{page_id}", JUST_ENOUGH)
        for page_id in range(100, 140)
    ),
    *[
        (1, "http://a.test/", TOO_SMALL),
        (2, "http://b.test/", TOO_SMALL),
        (3, None, None),
        (4, "", ""),
    ],
    *[(5, "http://c.test/ü \r\nWARC-Type: revisit", "\r\n\r\nWARC/1.1\r\n\r\n")] * 2,
    *[
        (None, "http://d.test/", JUST_ENOUGH),
        (6, "http://e.test/", "<p>long</p>" * 600_000),
    ],
]


def pages(spark, rows):
    return table(spark, "page_id long, url string, html string", rows)


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("warc") / "with space"
    archive = WarcArchive(spark, str(archive_dir), max_gap=400, max_read=2_000)
    pages_df = with_clashing_columns(pages(spark, PAGES), "payload", "offset", "last")
    archive.write(
        pages_df,
        captured_at=datetime(2025, 3, 1, tzinfo=timezone.utc),
        file_bytes=3_000,
    )
    return archive, archive_dir / "records"


def test_archived_pages_query_matches_reference_sql(spark, sample_dir):
    assert_same_rows(
        queries.archived_pages(spark, sample_dir),
        run_reference_sql("archived_pages", sample_dir, "pages"),
    )


def test_pages_round_trip_with_full_and_filtered_index(written):
    archive, _ = written
    all_pages = [(page_id, url, html or "") for page_id, url, html in PAGES]
    assert_same_rows(archive.read_pages(archive.index()), all_pages)
    filtered_index_df = archive.index().filter("url LIKE '%/10_' OR page_id = 2")
    assert_same_rows(
        archive.read_pages(filtered_index_df), [*all_pages[:10], all_pages[41]]
    )


def test_large_duplicate_payloads_become_revisits_of_max_page_id(written):
    archive, _ = written
    expected = []
    for page_id, url, html in PAGES:
        payload = (html or "").encode()
        is_revisit = html == JUST_ENOUGH and page_id != 139
        record_type, refers_to, stored_payload = (
            ("revisit", 139, None) if is_revisit else ("response", None, payload)
        )
        expected.append(
            (
                page_id,
                url,
                record_type,
                hashlib.sha1(payload).hexdigest(),
                refers_to,
                len(payload),
                stored_payload,
            )
        )
    assert_same_rows(archive.read(archive.index()), expected)


def test_files_can_be_read_sequentially_without_index(written):
    files = list(written[1].glob("*.warc.gz"))
    records = []
    for file in files:
        data = gzip.decompress(file.read_bytes())
        while data:
            header, _, data = data.partition(b"\r\n\r\n")
            records.append(
                dict(re.findall(r"\r\n([\w-]+): ([^\r]*)", header.decode("ascii")))
            )
            end = int(records[-1]["Content-Length"])
            assert (
                header.startswith(b"WARC/1.1\r\n")
                and data[end : end + 4] == b"\r\n\r\n"
            )
            data = data[end + 4 :]
    assert len(files) > 1 and len(records) == len(PAGES)
    assert {record["WARC-Date"] for record in records} == {"2025-03-01T00:00:00Z"}
    [original_id] = [
        record["WARC-Record-ID"] for record in records if record.get("Page-ID") == "139"
    ]
    assert {
        record["WARC-Refers-To"]
        for record in records
        if record["WARC-Type"] == "revisit"
    } == {original_id}


def test_coalesces_nearby_byte_ranges_up_to_max_read():
    byte_ranges = [
        (0, 10),
        (10, 10),
        (10, 10),
        (25, 10),
        (41, 10),
        (51, 45),
        (96, 500),
        (596, 1),
    ]
    reads = coalesce(
        ({"offset": offset, "length": length} for offset, length in byte_ranges),
        max_gap=5,
        max_read=50,
    )
    assert [[entry["offset"] for entry in read] for read in reads] == [
        [0, 10, 10, 25],
        [41],
        [51],
        [96],
        [596],
    ]


def test_ignores_orphan_file_and_raises_on_corrupt_record(spark, tmp_path):
    archive = WarcArchive(spark, str(tmp_path))
    archive.write(pages(spark, PAGES[:1]))
    [file] = (tmp_path / "records").iterdir()
    file.with_name("lost.warc.gz").write_bytes(file.read_bytes()[:50])
    assert archive.read(archive.index()).count() == 1
    file.write_bytes(file.read_bytes()[:-9] + bytes(9))
    with pytest.raises(PythonException, match="DamagedRecord"):
        archive.read(archive.index()).collect()


def test_empty_archive_is_readable_and_cannot_be_overwritten(spark, tmp_path):
    archive = WarcArchive(spark, str(tmp_path))
    archive.write(pages(spark, []))
    assert archive.read_pages(archive.index()).collect() == []
    with pytest.raises(AnalysisException, match="already exists"):
        archive.write(pages(spark, PAGES[:1]))
