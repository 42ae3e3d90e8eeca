"""Master records of clubs, on small tables with expected rows written out."""

from datetime import datetime

from feedloom.plans.clubs import CLUB_COLUMNS, Feed
from feedloom.plans.masters import club_rows, master_records


def _club(**members):
    return {**dict.fromkeys(CLUB_COLUMNS, ""), **members}


def test_lost_ids_are_found_and_gaps_erase_nothing(spark):
    """Made-up clubs: one sent with gaps, one without its id, one that nobody knows."""
    place = {"name": "Azul", "city": "Rio", "stadium": "Sol"}
    published = [(*_club(club_id=" a1 ", president="Ana", **place).values(), datetime(2030, 1, 1)),
                 (*_club(club_id="B2", **place).values(), datetime(2020, 1, 1))]
    current = spark.createDataFrame(published, ", ".join(f"{c} string" for c in CLUB_COLUMNS) + ", published_at timestamp_ntz")
    sent = ['"club_id":"A1","name":"Azul FC","president":" "',
            '"club_id":"","name":" AZUL","city":"rio","stadium":"sol","nickname":"Blue"',
            '"club_id":" ","name":"Verde","city":"Rio","stadium":"Sol"', '"name":"Azul","city":"Rio"']
    lines = spark.createDataFrame([(i, 1, i, ('{"championship":"SERIE A",%s}' % s).encode()) for i, s in enumerate(sent)],
                                  "line_id long, file_id long, byte_offset long, raw binary")
    files = spark.createDataFrame([(1, datetime(2026, 1, 1))], "file_id long, arrived_at timestamp_ntz")
    masters, left_out = master_records(club_rows(current, Feed(lines, files)))
    found = {r.club_id: r.asDict() for r in masters.collect()}
    assert found == {
        # One row each for "A1" and "B2" under that name: the smaller id takes the row without one.
        "A1": {**_club(club_id="A1", name=" AZUL", city="rio", stadium="sol", president="Ana", nickname="Blue",
                       championship="SERIE A"), "rows": 3, "matched": 1},
        "B2": {**_club(club_id="B2", **place), "rows": 1, "matched": 0}}
    assert sorted((r.name, r.byte_offset) for r in left_out.collect()) == [("Azul", 3), ("Verde", 2)]
