"""Line ends, empty containers and nested objects, each read without a detour over copies of them."""

from pyspark.sql import functions as F

from feedloom.operators import classify as C
from feedloom.operators.project import Field, count_children, explode_children, project, project_children
from feedloom.plans.clubs import Feed

LINES = "line_id bigint, file_id bigint, byte_offset bigint, raw binary"


def _classified(spark, raws):
    return C.classify(spark.createDataFrame([(i, 1, 100 * i + 1, raw) for i, raw in enumerate(raws)], LINES))


def test_ends_of_lines_and_empty_containers(spark):
    # Made-up lines.
    raws = [b'{"a":1}', b'{"a":1}\r', b'{"a":1}\r\r', b' {"a":1} \r', b'{"a":1}\xc2\xa0', b"{}", b"{ \t}\r", b"{,}", b"{ x }", b'{"a":1}}',
            b'{"a":1} {"b":2}', b"{", b"[]", b"[ ]\r", b'{"\xff":1}', b"}", b'{"a":1,}', b"{\xc2\xa0}"]
    found = [(r.text, r.status) for r in _classified(spark, raws).orderBy("line_id").collect()]
    assert [text for text, _ in found] == [raw.decode("utf-8", "replace").strip() for raw in raws]
    bad = {i for i, (_, status) in enumerate(found) if status == C.MALFORMED}
    assert bad == {7, 8, 9, 10, 11, 15, 16, 17}
    assert {i for i, (_, status) in enumerate(found) if status == C.NOT_OBJECT} == {12, 13}


def test_children_are_read_from_their_array_without_copies(spark):
    arrays = [b'[{"x":1},null,3,{},[{"x":2}],{"x":"b","y":[1]}]', b"{}", b"null", b"[]", b'"t"']
    lines = _classified(spark, [b'{"kids":%s}' % a for a in arrays] + [b"{}"])
    spec = (Field("x"), Field("y"))
    direct = project_children(lines, spec, "kids", keep=("line_id",))
    copied = project(explode_children(lines, "kids", keep=("line_id",)), spec, "child", ("line_id", "child_position"))
    assert direct.columns == copied.columns
    assert sorted(direct.collect()) == sorted(copied.collect()) == [(0, 0, "1", ""), (0, 3, "", ""), (0, 5, "b", "[1]")]
    assert [r.n for r in lines.orderBy("line_id").select(count_children(F.col("record"), "kids").alias("n")).collect()] == [3, 0, 0, 0, 0, 0]

    def copies(df, array):
        return f"$.{array}, VariantType" in df._jdf.queryExecution().optimizedPlan().toString()

    assert copies(copied, "kids") and not copies(direct, "kids")
    feed = Feed(lines.select("line_id", "file_id", "byte_offset", "raw"))
    assert copies(feed.children, "players") and not copies(feed.players_unnumbered(), "players")
