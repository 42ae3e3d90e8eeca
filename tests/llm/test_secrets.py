import hashlib
import re

from feedloom.llm.secrets import find_secrets, redact, scan, secret_report

# Credentials made up for this test.
ACCESS = "AKIA" + "ABCD1234" * 2
TEXTS = {
    1: f'x password = "hunter2hunter" {ACCESS} tail',
    2: "TOKEN:short API_KEY='abc/def+1=' apikey=12345 toKen=abcdef",
    3: "deadbeef" * 3 + " " + "deadbeef" * 2 + "Z" + "0" * 30,
    4: "é🙂 secret: " + "f" * 40,
    5: None, 6: "", 7: "plain words " * 5000, 8: "AKIA" * 4, 9: "AKIAAKIA" + "A" * 12,
}
RULES = [("assign", r"(?ai)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", lambda m: len(m[2]) >= 6),
         ("access", r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20), ("hex", r"[0-9a-f]+", lambda m: len(m[0]) >= 24)]


def _plain(text):
    spans = sorted((m.start(), k, kind, m.end()) for k, (kind, rule, ok) in enumerate(RULES)
                   for m in re.finditer(rule, text or "") if ok(m))
    return [f"{kind}:{start}:{end}" for start, _, kind, end in spans]


def test_findings_follow_the_rules(spark, tmp_path):
    docs = spark.createDataFrame([(i, t, "clash") for i, t in [*TEXTS.items(), (10, TEXTS[1]), (10, TEXTS[1])]],
                                 "doc_id long, text string, blob string")
    rows = secret_report(scan(docs, str(tmp_path / "ledger"))).collect()
    assert len(rows) == len(TEXTS) + 2
    for row in rows:
        expected = _plain(TEXTS[1 if row.doc_id == 10 else row.doc_id])
        assert row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        assert row.n_assign == sum(s.startswith("assign") for s in expected)
        assert row.spans == ",".join(expected)


def test_only_unseen_contents_are_scanned(spark, tmp_path):
    ledger = str(tmp_path / "ledger")
    first = spark.createDataFrame([("a", TEXTS[1]), ("b", TEXTS[1]), ("c", "clean")], "path string, text string")
    second = first.unionByName(spark.createDataFrame([("d", TEXTS[3])], first.schema))
    scan(first, ledger)
    assert spark.read.parquet(ledger).count() == 2
    found = {r.path: len(r.findings) for r in scan(second, ledger).collect()}
    assert found == {"a": 2, "b": 2, "c": 0, "d": 2}
    assert spark.read.parquet(ledger).count() == 3
    scan(second, ledger, rule_version=2)
    assert spark.read.parquet(ledger).count() == 6
    assert scan(first.limit(0), str(tmp_path / "empty")).count() == 0


def test_redaction_keeps_the_rest(spark, tmp_path):
    docs = spark.createDataFrame([(1, TEXTS[1]), (2, "clean"), (3, None)], "doc_id long, text string")
    texts = {r.doc_id: r.text for r in redact(scan(docs, str(tmp_path / "ledger"))).collect()}
    assert texts == {1: 'x [SECRET]" [SECRET] tail', 2: "clean", 3: None}
    assert not find_secrets(texts[1])
