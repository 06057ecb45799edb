import hashlib
import io
from base64 import b32encode
from collections import defaultdict

import pytest

from starload.llm.warc import read_archive, read_archives, write_archive, write_archives

SCHEMA = "page_id long, url string, html string"


def test_pages_come_back_whole_and_copies_revisit_the_first(spark, scratch):
    rows = [(i, f"http://a.example/{i}\n", f"<p>page {i % 40} ü</p>" * 30) for i in range(100)]
    rows += [(7, None, None), (8, "u", ""), (3, "again", rows[3][2]), rows[5], (None, "n", rows[6][2]), (None, "n", "only here"), (1 << 60, "é", "big id")]
    pages = spark.createDataFrame(rows, SCHEMA)
    for least in (0, 1000):
        archives = write_archives(pages, f"{scratch}-{least}", revisit_from=least, archive_bytes=2000)
        got = read_archives(archives).collect()
        assert len(got) == len(rows) == sum(r.records for r in archives.collect())
        by_digest = defaultdict(list)
        for page_id, _, html in rows:
            data = (html or "").encode()
            by_digest[b32encode(hashlib.sha1(data).digest()).decode()].append((page_id, data))
        for digest, pages_of in by_digest.items():
            data = pages_of[0][1]
            records = [r for r in got if r.payload_digest == digest]
            assert sorted(str(r.page_id) for r in records) == sorted(str(p) for p, _ in pages_of)
            assert {r.payload_bytes for r in records} == {len(data)}
            stored = [r for r in records if r.record_type == "response"]
            assert all(r.payload == data and r.refers_to is None for r in stored)
            if len(data) >= least:
                first = min((p for p, _ in pages_of if p is not None), default=None)
                assert [r.page_id for r in stored] == [None if first is None else str(first)]
                assert all(r.refers_to == stored[0].page_id and r.payload is None for r in records if r.record_type == "revisit")
            else:
                assert len(stored) == len(records)


def test_empty_table_has_no_archives(spark, scratch):
    assert read_archives(write_archives(spark.createDataFrame([], SCHEMA), scratch)).count() == 0


def test_other_data_is_refused():
    with pytest.raises(ValueError):
        next(read_archive(io.BytesIO(b"0123456789")))


def test_each_record_is_a_frame_of_its_own(tmp_path):
    out = io.BytesIO()
    count, size = write_archive(iter([b"a" * 500, b"b" * 10]), out, 100, 1 << 20)
    assert (count, size) == (2, len(out.getvalue()))
    assert out.getvalue().count(b"\x28\xb5\x2f\xfd") == 2 and out.getvalue()[:4] == b"\x5d\x2a\x4d\x18"
