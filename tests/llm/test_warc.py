import base64
import gzip
import hashlib
import random
import zlib

import pytest
from pyspark.sql import functions as F

from closebook.llm import warc
from closebook.llm.warc_files import normalise_file
from tests.llm.corpus import EDGE_CASE_TEXTS, PAGES_SCHEMA
from tests.support import assert_rows_equal, create_df, values


def make_warc_record(record_id, block):
    header = (
        f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:test:{record_id}>\r\n"
    )
    return (
        f"{header}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )


def test_pages_round_trip_with_duplicates_as_revisit_records(spark, tmp_path):
    # Include payloads and a URL crafted to mimic WARC headers and record delimiters.
    html_bodies = [
        *EDGE_CASE_TEXTS,
        make_warc_record(0, b"x").decode(),
        "\r\n\r\n",
        "é" * 1_500_000,
        *["<p>"] * 300,
    ]
    rows = [(i, f"http://example.org/{i}", html) for i, html in enumerate(html_bodies)]
    rows += [(None, None, "<p>"), (-1, "a b\r\nPage-ID: 7", "own"), rows[3], rows[-1]]
    warc.write_pages(create_df(spark, rows, PAGES_SCHEMA), f"{tmp_path}/as stream")
    index_df = warc.normalise_archives(
        spark, f"{tmp_path}/as stream", f"{tmp_path}/é 100%"
    )

    def make_expected_row(page_id, url, html):
        payload = (html or "").encode()
        original_id = min(
            i
            for i, _, other_html in rows
            if i is not None and (other_html or "") == (html or "")
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record_fields = (
            ("response", None, payload)
            if page_id == original_id
            else ("revisit", original_id, None)
        )
        return page_id, *record_fields, len(payload), digest

    actual_df = warc.read_pages(index_df)
    assert_rows_equal(actual_df.drop("url"), [make_expected_row(*row) for row in rows])
    assert {"about:blank", "a%20b%0D%0APage-ID:%207"} < set(values(actual_df, "url"))


def test_each_record_is_one_gzip_member_at_indexed_offset(spark, tmp_path):
    blocks = [
        b"",
        random.Random(0).randbytes(3_000_000),
        gzip.compress(b"inner"),
        make_warc_record(9, b""),
    ]
    records = [
        make_warc_record(record_id, block) for record_id, block in enumerate(blocks)
    ]
    warc_bytes = b"".join(records)
    streams = {
        "one/crawl": gzip.compress(warc_bytes),
        "two/crawl": gzip.compress(warc_bytes[:100]) + gzip.compress(warc_bytes[100:]),
        "two/empty": gzip.compress(b""),
    }
    for name, stream in streams.items():
        path = tmp_path / "in" / f"{name}.warc.gz"
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(stream)

    for _ in range(2):
        index_df = warc.normalise_archives(
            spark, f"{tmp_path}/in", f"file://{tmp_path}/out/"
        )
    assert index_df.count() == 2 * len(records)
    for name in ("one", "two"):
        archive = (tmp_path / "out" / name / "crawl.warc.gz").read_bytes()
        entries = (
            index_df.where(F.col("archive").contains(f"/{name}/"))
            .orderBy("offset")
            .collect()
        )
        members = [archive[entry.offset :][: entry.length] for entry in entries]
        assert [zlib.decompress(member, 31) for member in members] == records
        assert b"".join(members) == archive
    filtered_index_df = index_df.where(F.col("record_id") == "<urn:test:2>")
    assert values(warc.read_records(filtered_index_df), "block") == [blocks[2]] * 2


@pytest.mark.parametrize(
    "stream",
    # Deliberately truncated or malformed archives.
    [
        gzip.compress(
            make_warc_record(0, b"whole") + make_warc_record(1, b"cut short")[:-9]
        ),
        gzip.compress(make_warc_record(0, b"whole"))[:-12],
        gzip.compress(b"WARC/1.0\r\nWARC-Type: resource"),
        gzip.compress(b"WARC/1.0\r\nContent-Length: -1\r\n\r\n"),
        gzip.compress(b"no archive"),
    ],
    ids=["block", "stream", "header", "length", "format"],
)
def test_corrupt_archive_raises_and_leaves_no_output(tmp_path, stream):
    (tmp_path / "in.gz").write_bytes(stream)
    with pytest.raises((ValueError, EOFError)):
        normalise_file(f"{tmp_path}/in.gz", f"{tmp_path}/out/in.warc.gz", level=1)
    assert not list((tmp_path / "out").iterdir())


def test_rejects_rewriting_archives_in_place(spark, tmp_path):
    with pytest.raises(ValueError, match="outside"):
        warc.normalise_archives(spark, str(tmp_path), f"file:{tmp_path}/")
