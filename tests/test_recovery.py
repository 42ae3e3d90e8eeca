"""Objects recovered from quarantined lines, against Python's own JSON reader."""

import json

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from feedloom.operators.recover import recover_objects
from feedloom.plans.clubs import CLUB_COLUMNS, Feed
from feedloom.plans.recovery import Recovery, recover_dead_letters
from feedloom.session import work_dir
from tests import model

# Lines made up for the test.
WHOLE = ['{} {}', '{"a":"} {"}{"b":[{}]}\t{"c":"\\"} {"}', '[{},{"x":1}]', '﻿{"a":1}', '﻿﻿ [ {"a":2} ] ', '{"a":12345678901234567890123}{"a":-0.0}']
BROKEN = ['{},{}', '{"a":[{} {}]}', '{"a":{} {}}', '[{} {}]', '[{},1]', '[]', '{}x{}', '{} [{}]', '[{}] {}', '{}]{}[', '[[{}]]', '{"a":1', '"{} {}"', '', None,
          '[{}],[{}]', '{"a":"x} {"b":1}', '1 2', '{} {}', "{'a':1}{}"]


def _plain(text):
    """Objects of a text by reading one value after another."""
    def no(constant):
        raise ValueError(constant)

    reader, text, found = json.JSONDecoder(parse_constant=no), (text or "").lstrip("﻿").strip(" \t\n\r"), []
    try:
        if text.startswith("["):
            found = json.loads(text, parse_constant=no)
        else:
            while text:
                value, end = reader.raw_decode(text)
                found.append(value)
                text = text[end:].lstrip(" \t\n\r")
    except ValueError:
        return []
    return found if all(isinstance(x, dict) for x in found) else []


def test_only_whole_objects_are_recovered(spark):
    texts = [*WHOLE, *BROKEN, '{"k":1}' * 3000]
    lines = spark.createDataFrame(list(enumerate(texts)), "line_id int, text string")
    got = {}
    for r in recover_objects(lines).select("line_id", "object_position", F.size(F.expr("try_variant_get(record, '$', 'map<string,variant>')")).alias("n")).collect():
        got.setdefault(r.line_id, {})[r.object_position] = r.n
    expected = {i: {n: len(x) for n, x in enumerate(_plain(t))} for i, t in enumerate(texts) if _plain(t)}
    assert got == expected and set(expected) == {*range(len(WHOLE)), len(texts) - 1}


def test_feed_letters(spark, data_dir):
    for size in ("odd", "sf0.01"):
        letters = [r for r in model.ingest(pq.read_table(data_dir / size / "feed_lines.parquet").to_pylist())[0] if r["status"] in ("malformed", "not_object")]
        expected = {(r["line_id"], n) for r in letters for n, _ in enumerate(_plain(r["text"]))}
        found = recover_dead_letters(spark, str(data_dir / size)).collect()
        assert {(r.line_id, r.object_position) for r in found} == expected and len(found) == len(expected) > 0
        assert all((r.club_id is None and r.players == 0) == (r.reason != "") for r in found)


def test_running_again_adds_nothing(spark):
    raws = [b'{"championship":"SERIE A","club_id":"1","players":[{"name":"a"},{}]} {"championship":"x"}', b"junk", b'[{"championship":"serie b","club_id":"2"}]']
    feed = Feed(spark.createDataFrame([(i, 1, 100 * i, r) for i, r in enumerate(raws)], "line_id long, file_id long, byte_offset long, raw binary"))
    recovery = Recovery(spark, work_dir(spark, "recovery_test"))
    for _ in range(2):
        recovery.run(feed)
        assert sorted((r.line_id, r.object_position, r.reason, r.club_id, r.players) for r in recovery.read("objects").collect()) == [
            (0, 0, "", "1", 2), (0, 1, "CHAMPIONSHIP_OUT_OF_SCOPE", None, 0), (2, 0, "", "2", 0)]
        assert recovery.read("objects").columns[3:-1] == list(CLUB_COLUMNS)
        assert sorted((r.club_id, r.name) for r in recovery.read("players").collect()) == [("1", ""), ("1", "a")]
        assert [r.text for r in recovery.quarantine().collect()] == ["junk"]
