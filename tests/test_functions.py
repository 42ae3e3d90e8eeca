"""Table-driven cases for the column operators, on small frames built here."""

import json
from datetime import date

from pyspark.sql import functions as F

from feedloom.functions.json_values import Value, mark_numbers_sql, to_text, value_kind
from feedloom.functions.masking import count_cpfs, count_emails, mask_cpf, mask_email
from feedloom.functions.text import WHITESPACE, strip_ws
from feedloom.functions.values import display_date, display_list, join_list, normalize_date
from feedloom.operators import classify as C
from feedloom.operators.rules import DEFAULT_RULES, first_failure, normalized_text
from tests import model


def _json_values(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, j string")
    return df.select("i", F.expr(f"try_parse_json({mark_numbers_sql('j')})").alias("v"))


def _eval(spark, texts, fn):
    df = _json_values(spark, texts).select("i", fn(Value.of("v")).alias("out"))
    got = {r.i: r.out for r in df.collect()}
    return [got[i] for i in range(len(texts))]


def test_to_text(spark):
    cases = ['26', '0', 'null', 'true', 'false', '2.0', '1.50', '" a "', '0.25', '-3', '1e5',
             '12345678.5', '[1,"a",{"b":null}]', '{"b":1,"a":"x"}', '"é😀"', '0.0001234']
    expected = [model.to_text(__import__("json").loads(c)) for c in cases]
    assert _eval(spark, cases, to_text) == expected
    df = spark.range(1).select(to_text(Value.of("CAST(NULL AS VARIANT)")).alias("o"))
    assert df.first().o == ""


def test_value_kind(spark):
    cases = ['"s"', '1', '2.0', '1e3', 'true', 'null', '[1]', '{}', '123456789012345678901234']
    assert _eval(spark, cases, value_kind) == ["string", "integer", "float", "float", "boolean",
                                              "null", "array", "object", "integer"]


def test_normalize_date(spark):
    days = [date(1, 1, 1), date(1899, 12, 31), date(2000, 2, 29), date(2031, 7, 4)]
    layouts = ("{0:04}-{1:02}-{2:02}", "{2:02}/{1:02}/{0:04}", "{0:04}/{1:02}/{2:02}",
               "{0:04}-{1}-{2}", "{2}/{1}/{0:04}", "\t{0:04}-{1:02}-{2:02} ")
    accepted = {layout.format(d.year, d.month, d.day): d.isoformat() for d in days for layout in layouts}
    refused = ["1900-02-29", "31/04/2031", "2031/00/10", "04-07-2031", "31-07-04", "2031-007-04",
               "2031-07-04 12:00", "0000-05-05", "tomorrow", "", " "]
    cases = [json.dumps(t) for t in [*accepted, *refused, None, 20310704]]
    assert _eval(spark, cases, normalize_date) == [*accepted.values()] + [""] * (len(refused) + 2)


def test_join_list(spark):
    cases = ['["azul", null, "branco"]', '[1, 2]', '[]', 'null', '"azul"', '["a", null, "", "b"]', '{"a":1}']
    assert _eval(spark, cases, join_list) == ["azul|branco", "1|2", "", "", "", "a||b", ""]


def test_display_list_and_date(spark):
    cases = ['[" azul ", null, "", "preto"]', '" x "', '5', '[0, false, [], {}, "a"]', '[[null], "a"]']
    assert _eval(spark, cases, display_list) == ["azul, preto", "x", "", "a", "[null], a"]
    df = spark.createDataFrame([("2024-01-18",), ("2024-1-8",), (" 2024 ",), ("",), ("a-b-c-d",)], "s string")
    got = [r.o for r in df.select(display_date(F.col("s")).alias("o")).collect()]
    assert got == ["18/01/2024", "8/1/2024", "2024", "", "a-b-c-d"]


def test_championship_rule(spark):
    accepted = [change(f"{pad}{word} {tier}{pad}") for change in (str.upper, str.title, str.swapcase)
                for word in ("serie", "série") for tier in "ab" for pad in ("", "  ")]
    refused = ["Serie D", "Serie", "A", "Copa Serie A", "Serie-B", "  ", "7", "Se\u0301rie B", "Série\tA"]
    ok, out = ([json.dumps({"championship": name}) for name in names] for names in (accepted, refused))
    invalid = ['{"championship":""}', '{"championship":null}', '{}', '{"championship":123}']
    texts = ok + out + invalid
    df = _json_values(spark, texts).select("i", first_failure("v", DEFAULT_RULES).alias("r"),
                                           normalized_text(Value.member("v", "championship")).alias("n"))
    got = {r.i: r.r for r in df.collect()}
    expected = [""] * len(ok) + ["CHAMPIONSHIP_OUT_OF_SCOPE"] * len(out) + ["CHAMPIONSHIP_INVALID"] * len(invalid)
    assert [got[i] for i in range(len(texts))] == expected


def test_masking(spark):
    # Made-up addresses and taxpayer numbers for the test.
    cases = ["mail:a@b.c;x", "(a@b.com).", "a@b@c.d", "@.", "a@b", "a.b@c", "o'neil@x.com",
             "123.456.789-00@x", "12345678900", "123.456.789-001", "é123.456.789-00", "x\ta@b.c y",
             "[a@b.c] {d@e.f}", "contato: ana@mail.example, cpf 111.222.333-44."]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(cases)], "i int, t string")
    df = df.select("i", mask_email(F.col("t")).alias("m"), count_emails(F.col("t")).alias("e"))
    df = df.select("i", "m", "e", mask_cpf(F.col("m")).alias("mc"), count_cpfs(F.col("m")).alias("c"))
    got = {r.i: r for r in df.collect()}
    for i, t in enumerate(cases):
        m, e = model.mask_email(t)
        mc, c = model.mask_cpf(m)
        assert (got[i].m, got[i].e, got[i].mc, got[i].c) == (m, e, mc, c), t
    twice = spark.createDataFrame([(cases[0],)], "t string").select(mask_email(mask_email(F.col("t"))).alias("m"))
    assert twice.first().m == "[EMAIL_OCULTO]"


def test_strip_whitespace(spark):
    s = WHITESPACE + "a b" + WHITESPACE
    assert spark.range(1).select(strip_ws(F.lit(s)).alias("o")).first().o == s.strip()


def _classify(spark, raws):
    rows = [(i + 1, 1, off, r) for i, (off, r) in enumerate(raws)]
    df = spark.createDataFrame(rows, "line_id bigint, file_id bigint, byte_offset bigint, raw binary")
    return {r.line_id: r for r in C.classify(df).select("line_id", "status", "json_type", "text", "bytes").collect()}


def test_line_classification(spark):
    # Dirty lines made up for the test: junk, repeated keys, BOMs, NaN, bad bytes.
    lines = [b'{"a":1} x', b'{"a":1}{"a":2}', b'{"a":1,}', b"{'a':1}", b'{"a":01}', b'{"a":1,"a":2}',
             b'\xef\xbb\xbf{"championship":"SERIE A"}', b'NaN', b'[1, 2]', b'null', b'true', b'"s"',
             b'4.0', b'12', b'  \t ', b'\xc2\xa0\r', b'{"championship": "Serie B"}\r', b'[]', b'{}',
             b'\xff\xfe{}', b'{"a":1}]', b'[1]]', b'{"a":{"b":1}', b'[' * 1000 + b']' * 1000,
             b'{"k":' + b'1' * 1000 + b'}', b'-0', b'1e400', b'{"a":"\\ud800"}']
    raws = []
    off = 0
    for i, l in enumerate(lines):
        raws.append((off, l))
        off += len(l) + 1
    got = _classify(spark, raws)
    for i, (off, raw) in enumerate(raws):
        exp = model.classify(i + 1, 1, off, raw)
        g = got[i + 1]
        assert (g.status, g.json_type, g.bytes) == (exp["status"], exp["json_type"], exp["bytes"]), raw[:40]


def test_bom_only_opens_a_file(spark):
    got = _classify(spark, [(0, b'\xef\xbb\xbf{"championship":"SERIE A"}'), (40, b'\xef\xbb\xbf{"a":1}')])
    assert got[1].status == "kept" and got[1].bytes == 26
    assert got[2].status == "malformed" and got[2].bytes == 10


def test_oversize_boundary(spark):
    ok = b'"' + b"a" * (C.MAX_LINE_BYTES - 3) + b'"'
    big = ok + b" "
    got = _classify(spark, [(0, ok), (len(ok) + 1, big)])
    assert got[1].status == "not_object" and got[1].bytes == C.MAX_LINE_BYTES - 1
    assert got[2].status == "oversize" and got[2].bytes == C.MAX_LINE_BYTES
