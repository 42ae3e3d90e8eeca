from pyspark.sql import functions as F

from feedloom.llm.shared import join_heavy


def test_rows_of_a_heavy_key_are_dealt_evenly(spark):
    # One key holds a third of all rows.
    rows = spark.range(30_000).select(F.when(F.col("id") % 3 == 0, 7).otherwise(F.col("id")).alias("key"), F.col("id").alias("value"))
    rows = rows.unionByName(spark.sql("SELECT CAST(NULL AS BIGINT) key, -1L value"))
    table = rows.where("value % 2 = 0 or key = 7").groupBy("key").agg(F.count("*").alias("n"), F.min("value").alias("least"))
    settings = {"spark.sql.shuffle.partitions": "20", "spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        for how in ("inner", "left"):
            found = join_heavy(rows, table, "key", 30_000, how)
            assert found.columns == ["key", "value", "n", "least"]
            assert sorted(map(str, found.collect())) == sorted(map(str, rows.join(table, "key", how).select(found.columns).collect()))
            assert max(r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()) < 3_000
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
