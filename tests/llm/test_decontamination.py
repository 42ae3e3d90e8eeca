import random

from feedloom.llm.decontamination import common_in_order, drop_contaminated, leaked_items


def _subsequence(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        new = [0]
        for j, y in enumerate(b):
            new.append(row[j] + 1 if x == y else max(row[j + 1], new[j]))
        row = new
    return row[-1]


def test_common_subsequence():
    rng = random.Random(1)
    for _ in range(200):
        a, b = ([rng.randrange(5) for _ in range(rng.randrange(1, 30))] for _ in range(2))
        assert common_in_order(a, b) == _subsequence(a, b)


def test_leaks_are_found_and_clean_texts_left(spark):
    rng = random.Random(4)
    common = ["the", "of", "and", "to", "in"]

    def text(n):
        return [rng.choice(common) if rng.random() < 0.4 else "".join(rng.choice("abcdefghij") for _ in range(5)) for _ in range(n)]

    items = {i: text(rng.randint(15, 60)) for i in range(20)} | {20: text(8), 21: ["the", "of"], 22: None, 23: []}
    docs, expected = {}, set()
    for d in range(400):
        body = text(rng.randint(0, 300))
        if d < 120:
            item = d % 21
            copy = list(items[item])
            if d >= 84 and item != 20:  # paraphrases: some words changed after the start
                for k in range(16, len(copy) - 5, 6):
                    copy[k] = "changed"
            at = rng.randint(0, len(body))
            body = body[:at] + copy + body[at:]
            expected.add((d, item))
        if ("the", "of") in zip(body, body[1:]):
            expected.add((d, 21))
        docs[d] = " ".join(body).upper() if d % 3 else "### ".join(body)
    docs |= {500: None, 501: "", 502: "word " * 20_000}
    table = spark.createDataFrame([(i, t, "s") for i, t in docs.items()], "doc_id long, text string, share string")
    bench = spark.createDataFrame([(i, None if w is None else " ".join(w), 0) for i, w in items.items()], "item_id long, text string, doc_id int")
    assert {(r.doc_id, r.item_id) for r in leaked_items(table, bench).collect()} == expected
    kept = drop_contaminated(table, bench)
    assert {r.doc_id for r in kept.collect()} == set(docs) - {d for d, _ in expected} and kept.columns == table.columns
    assert leaked_items(table.limit(0), bench).count() == 0
    assert leaked_items(table, bench.limit(0)).count() == 0


def test_reworded_items_are_found_whichever_part_was_kept(spark):
    rng = random.Random(5)

    def text(n):
        return ["".join(rng.choice("abcdefghij") for _ in range(4)) for _ in range(n)]

    def without(item, places):
        return [w for i, w in enumerate(item) if i not in places]

    def reworded(item, places):
        return [text(1)[0] if i in places else w for i, w in enumerate(item)]

    items = {i: text(n) for i, n in enumerate([5, 6, 8, 11, 14, 15, 16, 20, 33, 47, 60, 200])}
    docs, expected = [], set()
    for i, item in items.items():
        n = len(item)
        lost = n * 3 // 10
        copies = [without(item, range(lost)), reworded(item, range(lost)), reworded(item, range(n - lost, n)),
                  reworded(item, range(0, n, 4)[:lost]), *(reworded(item, rng.sample(range(n), lost)) for _ in range(20)),
                  reworded(item, rng.sample(range(n - 5), min(n - 5, n // 2)))]  # the last keeps the answer
        for copy in copies:
            expected.add((len(docs), i))
            docs.append(text(rng.randint(0, 90)) + copy + text(rng.randint(0, 90)))
        docs.append(text(30) + reworded(item, range(0, n, 2)) + text(30))  # too little is left
    table = spark.createDataFrame([(d, " ".join(t)) for d, t in enumerate(docs)], "doc_id long, text string")
    bench = spark.createDataFrame([(i, " ".join(t)) for i, t in items.items()], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in leaked_items(table, bench).collect()} == expected
