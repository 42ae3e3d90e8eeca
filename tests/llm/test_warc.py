import hashlib

from feedloom.llm.warc import archive_report, chunked, dechunked, read_records, reassemble, write_archives


def _written(spark, rows, path, **options):
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, payload string")
    write_archives(pages, path, **options)
    return read_records(spark, path)


def test_framing_round_trip():
    for payload in (b"", b"x", b"WARC/1.1\r\n" * 3, b"WARC/1.1", b"x" * 8188 + b"WARC/1.1 y", bytes(range(256)) * 100):
        framed = chunked(payload)
        assert b"WARC/1.1" not in framed
        assert dechunked(b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n" + framed) == payload


def test_pages_survive_in_segments(spark, tmp_path):
    long = "é\r\n\r\nWARC/1.1\r\n日" * 3000
    rows = [(5, "u", long, None), (3, "a\r\nb", long, None), (9, None, long, None), (1, "", None, None), (2, "u", "", None),
            (4, "u", "short", None), (6, "u", "short", None), (7, "u", "y" * 100, None), (None, "u", "y" * 100, None), (8, "u", "z" * 99, None)]
    records = _written(spark, rows, str(tmp_path / "a"), segment_bytes=500)
    assert records.where("type = 'continuation'").count() > 50
    found = {r.page_id: r for r in archive_report(reassemble(records)).collect()}
    assert len(found) == len(rows)
    for page_id, _, html, _ in rows:
        data = (html or "").encode()
        row = found[page_id]
        assert (row.payload_bytes, row.payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
        expected = {5: 3, 9: 3, None: 7}.get(page_id)
        assert (row.record_type, row.refers_to) == ("revisit" if expected else "response", expected)


def test_version_at_the_end_of_pages_urls_chunks_and_segments(spark, tmp_path):
    ends = ["WARC/1.1", "a WARC/1.1\r", "x" * 8184 + "WARC/1.1", "x" * 8184 + "WARC/1.1 and more"]
    rows = [(i, "http://example.org/WARC/1.1", html, None) for i, html in enumerate(ends)]
    # Pages whose first segment ends at each place in and behind the version.
    rows += [(10 + n, "u WARC/1.1\n", "y" * (380 + n) + "WARC/1.1" + "z" * 50, None) for n in range(40)]
    found = archive_report(reassemble(_written(spark, rows, str(tmp_path / "a"), segment_bytes=500))).collect()
    assert {r.page_id: r.payload_digest for r in found} == {i: hashlib.sha256(html.encode()).hexdigest() for i, _, html, _ in rows}


def test_missing_segment_is_noticed(spark, tmp_path):
    records = _written(spark, [(1, "u", "word " * 1000, None), (2, "u", "fine", None)], str(tmp_path / "b"), segment_bytes=700)
    pages = reassemble(records.where("segment is null or segment != 3"))
    assert {r.page_id: r.intact for r in pages.collect()} == {1: False, 2: True}
    assert archive_report(reassemble(_written(spark, [], str(tmp_path / "c")))).count() == 0
