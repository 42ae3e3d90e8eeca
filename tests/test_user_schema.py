"""A feed that is not about football, as a batch and as a stream, under one schema."""

from collections import Counter

import pytest

from feedloom.functions.values import join_list, normalize_date
from feedloom.operators.project import Field
from feedloom.operators.rules import one_of_rule
from feedloom.operators.schema import FeedSchema, Output
from feedloom.streaming import files as file_stream
from feedloom.streaming.files import FileStream

# Field names that clash with the columns of the job itself.
LOANS = FeedSchema(
    parents=Output("loans", (Field("file_id", "loan"), Field("reader", "reader's name"), Field("record", "due", normalize_date))),
    children=Output("books", (Field("line_id", "title"), Field("Tags", "tags", join_list)), ("Loan", "Since", "Title", "Tags")),
    array="books", inherited=(Field("loan"), Field("since", "from", normalize_date)),
    rules=(one_of_rule("state", ("open", "late"), "STATE"),),
)
# A library's loans, made up for the test.
FILES = {
    "a [1].jsonl": '{"loan":1,"reader\'s name":"Ann, \\"A\\"","state":"open","due":"03/02/2026","from":"2026/1/2","books":[{"title":"x\\ny","tags":["a",null,2]},7,{}]}\n'
                   '{"loan":2,"state":"Open","books":[{"title":"no"}]}\n',
    "b.jsonl": 'junk\n{"loan":3,"state":"late","due":"soon"}\n[]\n',
    "empty.jsonl": "",
    "c.jsonl": '{"loan":"4","state":"open","books":[{"title":null}]}\n{"loan":5}',
}
EXPECTED = Counter({
    ("loans.csv", "file_id,reader,record"): 1, ("loans.csv", '1,"Ann, ""A""",2026-02-03'): 1, ("loans.csv", "3,,"): 1, ("loans.csv", "4,,"): 1,
    ("books.csv", "Loan,Since,Title,Tags"): 1, ("books.csv", '1,2026-01-02,"x\ny",a|2'): 1, ("books.csv", "1,2026-01-02,,"): 1, ("books.csv", "4,,,"): 1,
    ("dlq_errors.txt", "[LINHA:1][JSON_MALFORMADO] junk"): 1, ("dlq_errors.txt", "[LINHA:3][TIPO_INVALIDO:list] []"): 1,
})


def _records(df):
    return Counter((r.output, r.record) for r in df.collect())


def test_stream_gives_the_same_records_across_a_crash_and_restarts(spark, tmp_path, monkeypatch):
    (tmp_path / "in").mkdir()

    def stream():
        return FileStream(spark, str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "checkpoint"), LOANS)

    names = ["empty.jsonl", "a [1].jsonl", "b.jsonl", "c.jsonl"]
    for name in names[:2]:
        (tmp_path / "in" / name).write_text(FILES[name])
    stream().run_available(max_files_per_trigger=1)
    for name in names[2:]:
        (tmp_path / "in" / name).write_text(FILES[name])

    def published_but_not_recorded(*args, **options):
        run_pipeline(*args, **options)
        raise RuntimeError("made up for the test")

    run_pipeline = file_stream.run_pipeline
    monkeypatch.setattr(file_stream, "run_pipeline", published_but_not_recorded)
    with pytest.raises(Exception):
        stream().run_available(max_files_per_trigger=1)
    monkeypatch.undo()
    stream().run_available(max_files_per_trigger=1)
    stream().run_available()
    assert len(stream().runs()) == len(FILES) - 1
    assert _records(stream().read()) == EXPECTED
    assert stream().counters().first().linhas_lidas == 7
