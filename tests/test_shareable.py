"""The shareable feed: masked strings, and every other byte as received."""

from pyspark.sql import functions as F

from feedloom.functions import masking
from feedloom.functions.redaction import redact_line
from feedloom.plans.quality import run_stats, stats
from feedloom.plans.clubs import Feed
from feedloom.plans.shareable import redact_lines, shareable_feed, write_deliveries
from feedloom.sources import tables

E, C = masking.EMAIL_MARK, masking.CPF_MARK


def test_lines(spark):
    # Addresses and numbers made up for the test.
    cases = [
        (0, b'\xef\xbb\xbf {"a@b.c" : "x 123.456.789-00", "n":1.50}\r', f'\ufeff {{"{E}" : "x {C}", "n":1.50}}\r'.encode(), 1, 1),
        (5, rb'["a@b.c", "q\"u@v.w\\", "\ud83d\ude00 123.456.789-00"]',
         rf'["{E}", "q\"{E}\\", "\ud83d\ude00 {C}"]'.encode(), 2, 1),
        (5, rb'{"t":"tab\tu@v.w", "u":"o\u0027neil@x.com"}', rf'{{"t":"{E}", "u":"o\u0027{E}"}}'.encode(), 2, 0),
        (0, b"\xef\xbb\xbf\xc2\xa0a@b.c\xc2\xa0", b"\xef\xbb\xbf\xc2\xa0" + E.encode() + b"\xc2\xa0", 1, 0),
        (5, b"\xef\xbb\xbfa@b.c {", E.encode() + b" {", 1, 0),
        (5, b'\xe9 {"x\xe9@b.c" \xff123.456.789-00', b'\xe9 {"' + E.encode() + b'" \xff' + C.encode(), 1, 1),
        (5, b'{"\xe9": "\xff@b.c"}', b'{"\xe9": "' + E.encode() + b'"}', 1, 0),
        (5, b"a@b a.b@c 123.456.789-001", b"a@b a.b@c 123.456.789-001", 0, 0),
        (5, b"", b"", 0, 0),
    ]
    rows = [(i, 1, at, raw) for i, (at, raw, *_) in enumerate(cases)]
    lines = spark.createDataFrame(rows, "line_id long, file_id long, byte_offset long, raw binary")
    found = {r.line_id: (bytes(r.raw), r.emails, r.cpfs) for r in redact_lines(lines).collect()}
    assert found == {i: tuple(want) for i, (_, _, *want) in enumerate(cases)}


def test_plain_text_is_masked_like_dead_letters(spark):
    texts = ["mail:a@b.c;x", "o'neil@x.com", "a@b@c.d @. a@b a.b@c", "123.456.789-00@x", "123.456.789-00@x.y", "é123.456.789-00 ½123.456.789-00",
             "٣٣٣.456.789-00", "x\t111.222.333-44,a@b.c]"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    masked = masking.mask_email(F.col("t"))
    want = df.select("t", masking.mask_cpf(masked), masking.count_emails(F.col("t")), masking.count_cpfs(masked)).collect()
    assert [redact_line(t.encode(), False, False) for t in texts] == [(m.encode(), e, c) for _, m, e, c in want]


def test_feed_is_ingested_alike(spark, data_dir, tmp_path):
    folder = str(data_dir / "odd")
    before = {r.line_id: bytes(r.raw) for r in tables.feed_lines(spark, folder).collect()}
    after = shareable_feed(spark, folder).collect()
    assert len(after) == len(before) and sum(r.emails for r in after) and sum(r.cpfs for r in after)
    for r in after:
        assert r.emails + r.cpfs or bytes(r.raw) == before[r.line_id]
    lines = redact_lines(tables.feed_lines(spark, folder)).drop("emails", "cpfs")
    assert stats(Feed(lines)).first() == run_stats(spark, folder).first()

    write_deliveries(lines, tables.feed_files(spark, folder), str(tmp_path / "out"))
    rows = sorted((r.file_id, r.byte_offset, bytes(r.raw)) for r in lines.collect())
    for file in tables.feed_files(spark, folder).collect():
        parts = sorted((tmp_path / "out" / f"file_id={file.file_id}").glob("part-*"))
        assert b"".join(p.read_bytes() for p in parts) == b"".join(raw + b"\n" for i, _, raw in rows if i == file.file_id)
