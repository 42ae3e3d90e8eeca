"""Physical plan properties that matter at scale."""

import re

import pytest

from feedloom.plans import merge, quality, records


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_dir):
    return str(data_dir / "sf0.01")


@pytest.mark.parametrize("plan", [records.clubs_table, records.players_table, quality.dead_letters,
                                  quality.run_stats, records.date_quality,
                                  records.normalize_dates, records.field_profile])
def test_one_parse_and_no_python(spark, folder, plan):
    text = _plan(plan(spark, folder))
    assert len(re.findall(r"parseJson|try_parse_json|ParseJson", text, re.IGNORECASE)) == 1, text[:2000]
    assert "EvalPython" not in text and "PythonUDF" not in text


@pytest.mark.parametrize("plan", [records.clubs_table, merge.club_history,
                                  merge.latest_club_version])
def test_no_window_over_all_rows(spark, folder, plan):
    text = _plan(plan(spark, folder))
    windows = re.findall(r"Window \[.*?\], \[(.*?)\], \[", text)
    assert windows or plan is merge.latest_club_version
    for keys in windows:
        assert keys.strip(), "a window without partition keys gathers every row in one task"


@pytest.mark.parametrize("query", [ records.clubs_table, quality.run_stats])
def test_lines_are_not_dealt_out_before_work_starts(spark, folder, query):
    assert "RoundRobinPartitioning" not in _plan(query(spark, folder))
