"""Generated load-test feeds: exact round trip through the ingest, and their league mix."""

from feedloom.plans.clubs import Feed
from feedloom.plans.quality import stats
from feedloom.sources.generate import generate_clubs
from tests import model


def test_generated_feed_round_trip(spark):
    lines, files = generate_clubs(spark, 3000, lines_per_file=700)
    rows = [r.asDict() for r in lines.collect()]
    rows = [{**r, "raw": bytes(r["raw"])} for r in rows]
    _, clubs, players, letters, expected = model.ingest(rows)
    assert stats(Feed(lines, files)).first().asDict() == expected
    assert expected["linhas_json_invalido"] == 0 and not letters
    share = expected["clubes_escritos"] / expected["linhas_lidas"]
    assert 0.85 < share < 0.95
    assert 2.0 < len(players) / expected["linhas_lidas"] < 3.0
    assert files.count() == 5
    by_file = {}
    for r in rows:
        by_file.setdefault(r["file_id"], []).append(r)
    for file_rows in by_file.values():
        file_rows.sort(key=lambda r: r["line_id"])
        offset = 0
        for r in file_rows:
            assert r["byte_offset"] == offset
            offset += len(r["raw"]) + 1
