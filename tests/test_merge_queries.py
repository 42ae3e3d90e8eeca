"""Change data capture plans compared with the plain-Python model."""

import pyarrow.parquet as pq
import pytest

from feedloom.plans import merge
from tests import model
from tests.conftest import rows_of

VALUES = ("name", "championship", "foundation_date", "city", "state", "country", "stadium",
          "president", "nickname", "colors")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_dir):
    folder = data_dir / request.param
    raw = pq.read_table(folder / "feed_lines.parquet").to_pylist()
    files = {r["file_id"]: r for r in pq.read_table(folder / "feed_files.parquet").to_pylist()}
    _, clubs, players, _, _ = model.ingest(raw)
    offsets = {r["line_id"]: r["byte_offset"] for r in raw}
    keyed = sorted((c for c in clubs if c["club_id"] != ""),
                   key=lambda c: (files[c["file_id"]]["arrived_at"], c["file_id"], offsets[c["line_id"]]))
    latest = {}
    for c in keyed:
        latest[c["club_id"]] = c
    return {"dir": str(folder), "folder": folder, "files": files, "keyed": keyed, "latest": latest,
            "players": players}


def test_latest_club_version(spark, case):
    got = rows_of(merge.latest_club_version(spark, case["dir"]), ["club_id"])
    assert set(got) == {(k,) for k in case["latest"]}
    for k, c in case["latest"].items():
        g = got[(k,)]
        assert g["line_id"] == c["line_id"]
        assert g["arrived_at"] == case["files"][c["file_id"]]["arrived_at"]
        assert all(g[v] == c[v] for v in VALUES)


def test_upsert_club_current(spark, case):
    current = {r["club_id"]: r for r in pq.read_table(case["folder"] / "club_current.parquet").to_pylist()}
    expected = dict(current)
    for k, c in case["latest"].items():
        expected[k] = {"club_id": k, **{v: c[v] for v in VALUES},
                       "published_at": case["files"][c["file_id"]]["arrived_at"]}
    got = rows_of(merge.upsert_club_current(spark, case["dir"]), ["club_id"])
    assert {k[0]: v for k, v in got.items()} == expected


def test_upsert_player_current(spark, case):
    current = pq.read_table(case["folder"] / "player_current.parquet").to_pylist()
    latest_lines = {c["line_id"]: c for c in case["latest"].values()}
    expected = [r for r in current if r["club_id"] not in case["latest"]]
    for p in case["players"]:
        if p["line_id"] in latest_lines:
            c = latest_lines[p["line_id"]]
            expected.append({"club_id": c["club_id"], **{k: p[k] for k in model.PLAYER_KEYS},
                             "published_at": case["files"][c["file_id"]]["arrived_at"]})
    got = [r.asDict() for r in merge.upsert_player_current(spark, case["dir"]).collect()]
    key = lambda r: tuple(str(r[k]) for k in ("club_id", *model.PLAYER_KEYS, "published_at"))
    assert sorted(got, key=key) == sorted(expected, key=key)


def test_club_changes(spark, case):
    current = {r["club_id"]: r for r in pq.read_table(case["folder"] / "club_current.parquet").to_pylist()}
    got = rows_of(merge.club_changes(spark, case["dir"]), ["club_id"])
    for k in set(current) | set(case["latest"]):
        g = got[(k,)]
        if k not in current:
            assert (g["change"], g["changed_columns"]) == ("new", [])
        elif k not in case["latest"]:
            assert (g["change"], g["changed_columns"]) == ("absent", [])
        else:
            diff = [v for v in VALUES if current[k][v] != case["latest"][k][v]]
            assert (g["change"], g["changed_columns"]) == (("changed", diff) if diff else ("unchanged", []))
    assert len(got) == len(set(current) | set(case["latest"]))


def test_player_changes(spark, case):
    current = pq.read_table(case["folder"] / "player_current.parquet").to_pylist()
    clubs = {r["club_id"] for r in pq.read_table(case["folder"] / "club_current.parquet").to_pylist()}
    got = rows_of(merge.player_changes(spark, case["dir"]), ["club_id"])
    both = clubs & set(case["latest"])
    assert set(got) == {(k,) for k in both}
    for k in both:
        old_rows = [r for r in current if r["club_id"] == k]
        new_rows = [p for p in case["players"] if p["line_id"] == case["latest"][k]["line_id"]]
        old = {r["player_id"] for r in old_rows} - {""}
        new = {p["player_id"] for p in new_rows} - {""}
        assert got[(k,)] == {"club_id": k, "added": len(new - old), "removed": len(old - new),
                             "kept": len(old & new), "old_rows": len(old_rows), "new_rows": len(new_rows)}


def test_club_history(spark, case):
    expected = {}
    last = {}
    for c in case["keyed"]:
        vals = tuple(c[v] for v in VALUES)
        at = case["files"][c["file_id"]]["arrived_at"]
        k = c["club_id"]
        if k not in last or last[k] != vals:
            versions = expected.setdefault(k, [])
            if versions:
                versions[-1]["valid_to"] = at
            versions.append({"club_id": k, **dict(zip(VALUES, vals)), "version": len(versions) + 1,
                             "valid_from": at, "valid_to": None})
            last[k] = vals
    got = rows_of(merge.club_history(spark, case["dir"]), ["club_id", "version"])
    flat = {(k, v["version"]): {**v, "is_current": v["valid_to"] is None} for k, vs in expected.items() for v in vs}
    assert got == flat
