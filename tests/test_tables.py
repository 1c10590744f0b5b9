"""Rows of a scan with few partitions are dealt out over the cores."""

from collections import Counter

from pyspark.sql import functions as F

from casewise.sources.tables import ensure_parallelism


def test_rows_are_dealt_evenly_without_a_sort(spark, capsys):
    # Made-up rows, half of them copies of one row.
    rows = spark.range(4000, numPartitions=1).select(
        F.when(F.col("id") % 2 == 0, "same").otherwise(F.col("id").cast("string")).alias("text"))
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        dealt = ensure_parallelism(rows)
        dealt.explain()
        found = dealt.select("*", F.spark_partition_id().alias("part")).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert dealt.columns == ["text"]
    assert Counter(r["text"] for r in found) == Counter(r["text"] for r in rows.collect())
    sizes = Counter(r["part"] for r in found)
    assert len(sizes) == 8 and max(sizes.values()) < 2 * min(sizes.values())
    assert "RoundRobinPartitioning" not in capsys.readouterr().out
