"""Archives written and read back, in ranges that cut through records, on made-up pages."""

import hashlib
import random
import zlib
from collections import Counter

import pytest
from pyarrow.fs import LocalFileSystem
from pyspark.sql import functions as F

from pitwall.llm import warc

SCHEMA = "page_id bigint, url string, html string, payload string, digest int, bytes int"


def made_up():
    r = random.Random(3)

    def page(n):
        return "".join(chr(r.choice([r.randint(32, 126), r.randint(160, 900), 10, 13])) for _ in range(n))

    same = page(5000)
    pages = [page(r.choice([3, 90, 2000, 30000])) for _ in range(60)] + [same] * 20
    pages += [None, "", "", "a" * 99, "a" * 99, "a" * 100, "a" * 100, "HTTP/1.1 200\r\n\r\nWARC/1.1\r\n\r\n" * 9, page(10) * 200_000]
    rows = [(k, f"http://example.com/{k}", html) for k, html in enumerate(pages)]
    r.shuffle(rows)
    rows += [rows[3], rows[3], (500, None, same), (501, "http://example.com/a b\r\nc: d", same), (None, "x", same), (None, None, None)]
    return [(*row, "x", 1, 2) for row in rows]


@pytest.mark.parametrize("range_bytes", [5003, 1 << 30])
def test_archives_read_back_as_the_pages_they_were(spark, scratch, range_bytes):
    rows = made_up()
    pages = spark.createDataFrame(rows, SCHEMA).repartition(3)
    archives = warc.write_archives(pages, f"file://{scratch}/archives")
    found = warc.read_archives(archives, range_bytes).withColumn("id", warc.row_id(F.col("record_id")).cast("bigint")).collect()

    first = {}
    for page_id, _, html, *_ in rows:
        if page_id is not None and len((html or "").encode()) >= 100:
            first[html] = min(first.get(html, page_id), page_id)
    expected = Counter()
    for page_id, url, html, *_ in rows:
        payload = (html or "").encode()
        refers_to = first.get(html, page_id)
        revisit = len(payload) >= 100 and refers_to != page_id
        expected[
            page_id,
            "revisit" if revisit else "response",
            f"urn:row:{refers_to}" if revisit else None,
            len(payload),
            hashlib.sha256(payload).hexdigest(),
            b"" if revisit else payload,
            url and url.replace(" ", "%20").replace("\r\n", "%0D%0A"),
        ] += 1
    columns = ("id", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload", "url")
    assert Counter(tuple(bytes(r[c]) if c == "payload" else r[c] for c in columns) for r in found) == expected
    assert warc.archives_in(spark, f"{scratch}/archives").count() == archives.count()


@pytest.mark.parametrize("block", [5, 600, 1 << 20])
def test_records_may_lie_anywhere_in_the_blocks_that_are_read(scratch, monkeypatch, block):
    monkeypatch.setattr(warc, "BLOCK", block)
    texts = [(html or "").encode() for _, _, html, *_ in made_up() if len(html or "") < 9000]
    (scratch / "a.warc.gz").write_bytes(b"".join(warc._member(warc.record("r", None, None, "", t, "")) for t in texts))
    size = (scratch / "a.warc.gz").stat().st_size
    with LocalFileSystem().open_input_file(str(scratch / "a.warc.gz")) as file:
        for part in (size, 997):
            found = [r["payload"] for at in range(0, size, part) for m in warc.members(file, at, at + part) for r in warc.records(m)]
            assert found == texts


def test_damaged_and_foreign_bytes_are_passed_over(spark, scratch):
    def member(data):
        pack = zlib.compressobj(6, zlib.DEFLATED, 31)
        return pack.compress(data) + pack.flush()

    def record(name, payload):
        return warc.record(name, None, None, "00", payload, "2024-01-01T00:00:00Z")

    one, two, three = (record(n, n.encode() * 50) for n in ("one", "two", "three"))
    # Made up: foreign members, a damaged record, the first bytes of a member and two records in one member.
    broken = bytearray(member(two))
    broken[40:60] = bytes(20)
    data = member(b"no record") + member(one) + bytes(broken) + b"\x1f\x8b\x08" * 5 + member(two + three) + member(one)[:-9]
    (scratch / "odd.warc.gz").write_bytes(data)
    (scratch / "empty.warc.gz").write_bytes(b"")
    for range_bytes in (50, 1 << 20):
        found = warc.read_archives(warc.archives_in(spark, str(scratch)), range_bytes).collect()
        assert sorted(r.record_id for r in found) == ["one", "three", "two"]


def test_empty_table_makes_no_archive(spark, scratch):
    archives = warc.write_archives(spark.createDataFrame([], SCHEMA), str(scratch))
    assert archives.count() == 0
    assert warc.read_archives(archives).count() == 0
