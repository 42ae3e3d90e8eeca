"""Numbers whose type, digits or sign a plain parse would lose, and awkward member names."""

import pytest

from feedloom.functions.json_values import Value
from feedloom.operators.rules import membership_rule
from feedloom.plans import records
from feedloom.plans.clubs import Feed

LINES = "line_id bigint, file_id bigint, byte_offset bigint, raw binary"


def _lines(spark, *texts):
    return spark.createDataFrame([(i, 1, 1000 * i, t.encode()) for i, t in enumerate(texts)], LINES)


@pytest.fixture(scope="module")
def rendered(spark, tmp_path_factory):
    def render(*texts):
        folder = str(tmp_path_factory.mktemp("numbers"))
        _lines(spark, *texts).write.parquet(f"{folder}/feed_lines.parquet")
        spark.sql("SELECT 1L file_id, '' path, '' partner, DATE'2026-01-01' feed_date, TIMESTAMP_NTZ'2026-01-01 00:00:00' arrived_at") \
            .write.parquet(f"{folder}/feed_files.parquet")
        return {r.member: (r.json_type, r.text) for r in records.to_text_fields(spark, folder).collect()}

    return render


def test_types_and_digits_of_long_numbers(rendered):
    digits = "1234567890" * 4
    found = rendered(
        '{"a":9223372036854775807, "b":-12345678901234567890 ,"c":' + digits + ',"d":5000000000000000000.0,'
        '"e":-0.0,"f":-0,"g":26.0,"h":1.12345678901234567890123,"i":[' + digits + ',"x"],'
        '"j":"is 12345678901234567890, -0.0 \\" 12345678901234567890","k":-0e3}')
    assert found == {
        "a": ("integer", "9223372036854775807"), "b": ("integer", "-12345678901234567890"), "c": ("integer", digits),
        "d": ("float", found["d"][1]), "e": ("float", "-0.0"), "f": ("integer", "0"), "g": ("float", "26.0"),
        "h": ("float", "1.1234567890123457"), "i": ("array", f'[{digits},"x"]'),
        "j": ("string", 'is 12345678901234567890, -0.0 " 12345678901234567890'), "k": ("float", "-0.0"),
    }
    assert float(found["d"][1]) == 5e18


def test_long_numbers_make_no_bad_line_good(spark):
    lines = _lines(spark, "{12345678901234567890:1}", "[012345678901234567890]", '{"a":12345678901234567890x}',
                   "12345678901234567890", '{"a":-0.0.0}')
    status = {r.line_id: r.status for r in Feed(lines).classified.select("line_id", "status").collect()}
    assert status == {0: "malformed", 1: "malformed", 2: "malformed", 3: "not_object", 4: "malformed"}


def test_rule_on_a_name_with_an_apostrophe(spark):
    rule = membership_rule("buyer's tier", ("GOLD",), "NONE", "OTHER")
    feed = Feed(_lines(spark, '{"buyer\'s tier":" gold "}', '{"buyer\'s tier":"tin"}', '{"a.b":1}'), rules=(rule,))
    assert {r.line_id: r.reason for r in feed.classified.select("line_id", "reason").collect()} == {0: "", 1: "OTHER", 2: "NONE"}
    assert Value.member("record", "a.b").v
