import hashlib
import heapq
import itertools
import random
import re

from feedloom.llm import conversation_repair as cr


def _search(rows):
    """(cost, audit, repaired rows) by trying edits in order of cost and audit until the roles fit."""
    seen, kinds = set(), []
    for role, text in rows:
        said = re.findall(r"[^\x20\x09-\x0D]", text)
        kinds.append("drop" if not said or (role, text) in seen else "ok" if said[-1] in ".!?" else "cut")
        seen.add((role, text))
    waiting = [(0, "", 0, ())]
    while True:
        cost, audit, at, out = heapq.heappop(waiting)
        if at > len(rows):
            return cost, audit, list(out)
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", "".join(r[:1] or "-" for r, _ in out)):
            heapq.heappush(waiting, (cost, audit, at + 1, out))
        if audit.count("I") < 3:
            for role in ("user", "assistant"):
                heapq.heappush(waiting, (cost + 5, audit + "I", at, (*out, (role, ""))))
        if at < len(rows):
            role, text = rows[at]
            heapq.heappush(waiting, (cost + 2, audit + "D", at + 1, out))
            if kinds[at] != "drop":
                extra = 5 * (kinds[at] == "cut")
                heapq.heappush(waiting, (cost + extra, audit + "K", at + 1, (*out, (role, text))))
                for new in ("user", "assistant"):
                    heapq.heappush(waiting, (cost + extra + 1, audit + "R", at + 1, (*out, (new, text))))


def test_repairs_equal_an_exhaustive_search():
    roles, texts = ("system", "user", "assistant", "tool", "", "sage"), ("One.", "two", " \t", "Three! \n", "é?", "")
    rng = random.Random(5)
    cases = [list(c) for c in itertools.product(itertools.product(roles[:3], ("One.", "two")), repeat=2)]
    cases += [[(rng.choice(roles), rng.choice(texts)) for _ in range(rng.randint(1, 5))] for _ in range(150)]
    for rows in cases:
        cost, audit = cr.cheapest_edits(cr.diagnose(rows)[0])
        assert (cost, audit, cr.apply_edits(audit, rows)) == _search(rows), rows


def test_long_conversations_take_linear_time():
    cost, audit = cr.cheapest_edits("ua" * 20_000 + "u" + "ua" * 20_000)
    assert (cost, len(audit), audit.count("D")) == (2, 80_001, 1)


def test_odd_rows_and_conversations_without_rows(spark):
    # Chats made up for the test.
    rows = [(1, 3, "user", "Hello.", 0), (1, 7, "assistant", "Hi!", 0), (1, 7, "assistant", "Hi!", 0), (1, None, None, None, 0),
            (2, None, "user", "cut", 0), (None, 1, "user", "No id.", 0)]
    chats = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, cost int")
    ids = spark.createDataFrame([(1,), (1,), (2,), (3,), (None,)], "conv_id long")
    found = {r.conv_id: tuple(r)[1:] for r in cr.repair_report(chats, ids).collect()}

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert found == {1: (3, 1, 1, 0, 2, 4, "DKKD", digest("user:Hello.\nassistant:Hi!")), 2: (0, 0, 0, 1, 0, 2, "D", digest("")),
                     3: (0, 0, 0, 0, 0, 0, "", digest("")), None: (0, 0, 0, 0, 0, 2, "D", digest(""))}
    assert cr.repair(chats.limit(0)).count() == 0
