import base64
import gzip
import hashlib
from itertools import accumulate

import pytest
from pyspark.errors import PythonException

from tests.results import assert_rows
from wordspan.llm.warc import read_warc, resolve_revisits, write_warc
from wordspan.llm.warc_records import format_record

SCHEMA = "page_id bigint, url string, html string"


def resource(block: bytes) -> bytes:
    return format_record({"WARC-Type": "resource"}, block, compress=False)


@pytest.mark.parametrize("compress", [True, False])
def test_edge_case_pages_round_trip(spark, table_of, tmp_path, compress):
    # Synthetic pages: one URL attempts header injection, and one page is itself a WARC archive.
    pages = [
        (5, "http://a.example/ü b", "<p>é</p>"),
        (3, "http://a.example/\r\nWARC-Type: forged", "<p>é</p>"),
        (None, None, "<p>é</p>"),
        (7, "", None),
        (8, "http://b.example", ""),
        (9, "http://c.example", resource(b"inner").decode() * 3),
        (10, "http://d.example", "long\r\n\r\n" * 100_000),
        *[(11, "http://e.example", "repeated")] * 2,
    ]
    output_path = str(tmp_path / "crawl 1%")
    assert (
        sum(
            row.records
            for row in write_warc(
                table_of(pages, SCHEMA), output_path, compress=compress
            ).collect()
        )
        == 9
    )
    records = resolve_revisits(
        read_warc(spark, output_path, split_bytes=100_000), ["page_id", "payload"]
    )

    original_ids = {5: 3, None: 3, 8: 7}
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in pages]
    assert_rows(
        records.selectExpr(
            "int(page_id)",
            "record_type",
            "int(original.page_id)",
            "stated_digest",
            "nvl(original.payload, payload)",
        ),
        [
            (
                page_id,
                "revisit" if page_id in original_ids else "response",
                original_ids.get(page_id),
                "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                payload,
            )
            for page_id, payload in payloads
        ],
    )
    assert_rows(
        records.filter("record_type = 'revisit'").selectExpr("url", "length(payload)"),
        [
            ("http://a.example/%C3%BC%20b", 0),
            ("about:blank", 0),
            ("http://b.example", 0),
        ],
    )


def test_deduplicates_payloads_unless_below_min_revisit_bytes(
    spark, table_of, tmp_path, without_broadcasts
):
    pages = [
        (n, "http://a.example", "tiny" if n % 2 else "a common error page")
        for n in range(600)
    ]
    write_warc(table_of(pages, SCHEMA), str(tmp_path / "crawl"), min_revisit_bytes=5)
    warc_bytes = b"".join(
        gzip.decompress(file.read_bytes()) for file in (tmp_path / "crawl").iterdir()
    )
    assert (
        warc_bytes.count(b"a common error page"),
        warc_bytes.count(b"tiny"),
        warc_bytes.count(b"WARC/1.1\r\n"),
    ) == (1, 300, 600)


def test_records_embedded_in_payloads_are_ignored_at_every_split(spark, tmp_path):
    # The last embedded record ends at the same offset as its enclosing record, so parsing
    # forward from an embedded record continues into the real records.
    embedded_records = resource(b"decoy") * 20 + resource(b"joins the true chain")[:-4]
    blocks = [
        b"first",
        embedded_records,
        b"",
        gzip.compress(resource(b"packed decoy")) * 10,
        *[b"x" * n for n in range(30)],
    ]
    uncompressed = [resource(block) for block in blocks]
    files = {
        "plain.warc": uncompressed,
        "stored.warc.gz": [
            gzip.compress(record, compresslevel=0) for record in uncompressed
        ],
    }
    expected = []
    for name, records in files.items():
        (tmp_path / name).write_bytes(b"".join(records))
        expected += [
            (name, *offset_and_block)
            for offset_and_block in zip(
                accumulate(map(len, records), initial=0), blocks
            )
        ]
    actual = read_warc(spark, str(tmp_path), split_bytes=97)
    assert_rows(
        actual.selectExpr("substring_index(file, '/', -1)", "offset", "payload"),
        expected,
    )


def test_truncated_record_raises_in_strict_mode_and_ends_file_otherwise(
    spark, tmp_path
):
    # The second record is deliberately truncated.
    (tmp_path / "cut.warc").write_bytes(
        resource(b"whole" * 30) + resource(b"cut off")[:-6]
    )
    (tmp_path / "empty.warc").touch()
    assert_rows(
        read_warc(spark, str(tmp_path), split_bytes=150, strict=False).select(
            "payload"
        ),
        [(b"whole" * 30,)],
    )
    with pytest.raises(PythonException, match="no valid record at offset"):
        read_warc(spark, str(tmp_path), split_bytes=150).collect()


def test_empty_table(spark, table_of, tmp_path):
    assert_rows(write_warc(table_of([], SCHEMA), str(tmp_path / "crawl")), [])
    assert_rows(read_warc(spark, str(tmp_path / "crawl")), [])
    with pytest.raises(FileExistsError):
        write_warc(table_of([], SCHEMA), str(tmp_path / "crawl"))


@pytest.mark.parametrize("compress", [True, False])
def test_very_long_url_round_trips(spark, table_of, tmp_path, compress):
    # A synthetic URL of about 100,000 characters that compresses poorly.
    url = "http://a.example/" + "".join(
        hashlib.sha1(b"%d" % n).hexdigest() for n in range(2500)
    )
    pages = [
        (1, url, "first"),
        (2, "http://b.example/", "second"),
        (3, url + "x", "third"),
    ]
    write_warc(
        table_of(pages, SCHEMA).coalesce(1), str(tmp_path / "crawl"), compress=compress
    )
    records = read_warc(spark, str(tmp_path / "crawl"), split_bytes=30_000)
    assert_rows(records.selectExpr("int(page_id)", "url", "string(payload)"), pages)
