"""Clubs written as JSON Lines: their exact text, and the way back through the ingest."""

import json

from feedloom.plans.clubs import CLUB_COLUMNS, PLAYER_COLUMNS, Feed
from feedloom.plans.export import club_lines

# Made-up cells with everything that JSON must escape, and some that it must not.
ODD = "".join(map(chr, range(0x20))) + '"\\u001F\\/\x7fé\U0001f600'


def test_lines_hold_the_tables_and_can_be_ingested_again(spark):
    club = ["c", ODD.strip(), "SERIE A", "2020-01-31", "", "x|y", " ", "n", "p", "k", "red||blue"]
    bare = ["d", *[""] * 10]
    players = [["c", "2", "B", "0", "007", "", ODD, "9" * 19], ["c", "10", "A", "31", "-1", "2001-02-03", "x", "1\n"],
               ["c", "2", "B", "0", "007", "", ODD, "9" * 19], ["other", *["1"] * 7]]
    lines = {r.club_id: r.line for r in club_lines(
        spark.createDataFrame([club, bare], ", ".join(f"{c} string" for c in CLUB_COLUMNS)),
        spark.createDataFrame(players, ", ".join(f"{c} string" for c in PLAYER_COLUMNS))).collect()}

    def text(cells, names, **other):
        return {**dict(zip(names, cells)), **other}

    squad = [text(p[1:], PLAYER_COLUMNS[1:], age=int(p[3])) for p in (players[1], players[0], players[0])]
    want = {"c": text(club, CLUB_COLUMNS, colors=["red", "", "blue"], players=squad),
            "d": text(bare, CLUB_COLUMNS, colors=[], players=[])}
    assert lines == {k: json.dumps(v, ensure_ascii=False, separators=(",", ":")) for k, v in want.items()}

    feed = Feed(spark.createDataFrame([(1, 1, 0, lines["c"].encode())], "line_id long, file_id long, byte_offset long, raw binary"))
    assert [list(r) for r in feed.clubs().select(*CLUB_COLUMNS).collect()] == [club]
    assert sorted(list(r) for r in feed.players().select(*PLAYER_COLUMNS).collect()) == sorted(players[:3])
