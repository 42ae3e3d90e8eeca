"""Reports over the published tables, on a small feed made up for the test."""

import pytest

from feedloom.plans import merge, quality


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("published"))
    raws = [
        # Invented club and people; the address and the taxpayer number are not real.
        '{"championship":"Série A","club_id":"1","state":"SP","president":"ann a@b.example 111.222.333-44",'
        '"players":[{"player_id":"1","age":20,"goals":"3"},{"player_id":"1","age":20,"goals":"3"},{"name":"x@y.example","age":31.0,"goals":"many"}, 5]}',
        '{"championship":" serie a ","club_id":"2","state":"SP"}',
        '{"championship":"serie c","club_id":"3","name":"c@d.example"}',
    ]
    spark.createDataFrame([(i, 1, 1000 * i, r.encode()) for i, r in enumerate(raws)], "line_id long, file_id long, byte_offset long, raw binary") \
        .write.parquet(f"{path}/feed_lines.parquet")
    spark.sql("SELECT 1L file_id, 'a' path, 'p' partner, DATE'2026-01-01' feed_date, TIMESTAMP_NTZ'2026-01-01 03:00:00' arrived_at") \
        .write.parquet(f"{path}/feed_files.parquet")
    clubs = ", ".join(f"'' {c}" for c in merge.VALUE_COLUMNS if c != "championship")
    at = "TIMESTAMP_NTZ'2025-01-01 00:00:00' published_at"
    spark.sql(f"SELECT '9' club_id, 'SERIE B' championship, {clubs}, {at}").write.parquet(f"{path}/club_current.parquet")
    spark.sql(f"SELECT club_id, '7' player_id, '' name, '40' age, '1' goals, '' debut_date, '' position, '' shirt_number, {at} "
              "FROM VALUES ('1'), ('8') t(club_id)").write.parquet(f"{path}/player_current.parquet")
    return path


def test_league_report(spark, folder):
    assert {tuple(r) for r in merge.league_report(spark, folder).collect()} == {("SERIE A", "SP", 2, 2, 25.5, 3), ("SERIE B", "", 1, 0, None, 0)}


def test_personal_data_in_published_cells(spark, folder):
    assert {tuple(r) for r in quality.published_pii_audit(spark, folder).collect()} == {
        (0, "clubs", None, "president", 1, 1, "ann [EMAIL_OCULTO] [CPF_OCULTO]"),
        (0, "players", 2, "name", 1, 0, "[EMAIL_OCULTO]"),
    }
