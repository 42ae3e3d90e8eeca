"""Whole-table queries compared with the plain-Python model, on the shared and odd tables."""

import pyarrow.parquet as pq
import pytest

from feedloom.plans import quality, records
from tests import model
from tests.conftest import rows_of


def _feed(folder):
    t = pq.read_table(folder / "feed_lines.parquet").to_pylist()
    return t, model.ingest(t)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_dir):
    folder = data_dir / request.param
    raw, (classified, clubs, players, letters, stats) = _feed(folder)
    return {"dir": str(folder), "raw": raw, "classified": classified, "clubs": clubs,
            "players": players, "letters": letters, "stats": stats}


def test_clubs_table(spark, case):
    got = rows_of(records.clubs_table(spark, case["dir"]), ["line_id"])
    assert len(got) == len(case["clubs"])
    for c in case["clubs"]:
        assert got[(c["line_id"],)] == c


def test_players_table(spark, case):
    got = rows_of(records.players_table(spark, case["dir"]), ["line_id", "child_position"])
    assert len(got) == len(case["players"])
    for p in case["players"]:
        assert got[(p["line_id"], p["child_position"])] == p


def test_dead_letters(spark, case):
    got = rows_of(quality.dead_letters(spark, case["dir"]), ["line_id"])
    assert len(got) == len(case["letters"])
    for d in case["letters"]:
        assert got[(d["line_id"],)] == d


def test_run_stats(spark, case):
    got = quality.run_stats(spark, case["dir"]).first().asDict()
    assert got == case["stats"]
    s = case["stats"]
    assert s["linhas_lidas"] == s["linhas_vazias"] + s["linhas_json_invalido"] + s["clubes_filtrados"] + s["clubes_escritos"]


def test_stats_per_file_sums_to_run(spark, case):
    per_file = quality.stats_per_file(spark, case["dir"]).collect()
    for k, v in case["stats"].items():
        if k != "erros_processamento":
            assert sum(r[k] for r in per_file) == v


def test_to_text_fields(spark, case):
    got = rows_of(records.to_text_fields(spark, case["dir"]), ["line_id", "member"])
    expected = {}
    for c in case["classified"]:
        if c["status"] in ("kept", "filtered"):
            for k, v in c["record"].items():
                expected[(c["line_id"], k)] = (model.kind(v), model.to_text(v), v)
    assert set(got) == set(expected)
    for key, (kind, text, v) in expected.items():
        assert got[key]["json_type"] == kind, key
        if not model.float_text_is_open(v) and not isinstance(v, (list, dict)):
            assert got[key]["text"] == text, key


def test_validate_records(spark, case):
    got = rows_of(records.validate_records(spark, case["dir"]), ["line_id"])
    for c in case["classified"]:
        if c["status"] in ("kept", "filtered"):
            reason, norm = model.championship(c["record"])
            g = got[(c["line_id"],)]
            assert (g["reason"], g["championship_norm"], g["is_valid"]) == (reason, norm, reason == "")


def test_join_colors(spark, case):
    got = rows_of(records.join_colors(spark, case["dir"]), ["line_id"])
    for c in case["classified"]:
        if c["status"] == "kept":
            v = c["record"].get("colors")
            g = got[(c["line_id"],)]
            assert g["element_count"] == (len(v) if isinstance(v, list) else None)
            if isinstance(v, list) and all(not isinstance(e, (float, list, dict)) for e in v):
                assert g["colors_text"] == model.join_list(v)
