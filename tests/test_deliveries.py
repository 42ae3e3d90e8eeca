"""Taking a delivery back, against merging the feed without it."""

import pytest
from pyspark.sql import functions as F

from feedloom.plans import deliveries, merge
from feedloom.plans.clubs import CLUB_COLUMNS, PLAYER_COLUMNS, Feed
from feedloom.plans.deliveries import ClubStore, retract_delivery
from feedloom.plans.quality import worst_files_top20
from feedloom.session import work_dir
from feedloom.sources import tables


def _bag(df, columns):
    return sorted(tuple(r) for r in df.select(*columns, "published_at").collect())


def _merged(spark, folder, without):
    """The published tables after merging the feed without some deliveries."""
    path = work_dir(spark, "without")
    for name in ("feed_files", "club_current", "player_current"):
        tables.read_table(spark, folder, name).write.parquet(f"{path}/{name}.parquet")
    tables.feed_lines(spark, folder).where(~F.col("file_id").isin(without)).write.parquet(f"{path}/feed_lines.parquet")
    return _bag(merge.upsert_club_current(spark, path), CLUB_COLUMNS), _bag(merge.upsert_player_current(spark, path), PLAYER_COLUMNS)


def test_tables_are_those_without_the_delivery(spark, data_dir, monkeypatch):
    folder = str(data_dir / "odd")
    store = ClubStore(spark, work_dir(spark, "store_test"))

    def state():
        return _bag(store.read("clubs"), CLUB_COLUMNS), _bag(store.read("players"), PLAYER_COLUMNS)

    store.create(tables.club_current(spark, folder), tables.player_current(spark, folder), Feed.from_tables(spark, folder))
    assert state() == _merged(spark, folder, [-1])
    ids = [r.file_id for r in worst_files_top20(spark, folder).orderBy("rank").collect()][:2]
    whole, touch = state(), deliveries.fs.touch

    def fail(*_):
        raise RuntimeError("made up for the test")

    monkeypatch.setattr(deliveries.fs, "touch", fail)
    with pytest.raises(RuntimeError):
        store.retract(ids[0])
    monkeypatch.setattr(deliveries.fs, "touch", touch)
    assert state() == whole
    assert store.retract(ids[0]).count() > 0
    once = state()
    assert once == _merged(spark, folder, ids[:1]) != whole
    assert store.retract(ids[0]).count() == 0 and state() == once
    store.retract(ids[1])
    assert state() == _merged(spark, folder, ids)


def test_report_of_a_retraction(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    worst = worst_files_top20(spark, folder).where("rank = 1").first().file_id
    lines = tables.feed_lines(spark, folder).select("line_id", "file_id")
    latest = {r.club_id for r in merge.latest_club_version(spark, folder).join(lines, "line_id").where(F.col("file_id") == worst).collect()}
    clubs, players = _merged(spark, folder, [worst])
    after = {row[0]: row for row in clubs}
    found = {r.club_id: r for r in retract_delivery(spark, folder).collect()}
    assert set(found) == latest
    for club_id, row in found.items():
        assert row.action == ("restored" if club_id in after else "removed")
        assert tuple(row[c] for c in (*CLUB_COLUMNS, "published_at"))[1:] == after.get(club_id, (None,) * 12)[1:]
        assert row.players_after == sum(p[0] == club_id for p in players)
