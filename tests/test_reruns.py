"""Jobs give the same result when repeated, and bad cells don't stop them."""

from pyspark.sql import functions as F

from casewise.operators import gold
from casewise.plans import features, lake


def test_holdout_and_folds_do_not_depend_on_partitioning(spark, small_dir):
    results = []
    for partitions in ("8", "5"):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        results.append([sorted((r["id"] or "", r[name]) for r in job(spark, small_dir).collect())
                        for job, name in ((features.stratified_holdout, "split"),
                                          (features.stratified_folds, "fold"))])
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1]


def test_registered_tables_can_be_read_after_a_second_run(spark, small_dir):
    for _ in range(2):
        names = {r["table_name"] for r in lake.register_gold_tables(spark, small_dir).collect()}
        assert names and all(spark.table(n).count() for n in names)


def test_an_oversized_code_gives_no_score(spark):
    one = spark.createDataFrame([("3000000000",), ("1",)], "suici_fm_a string")
    score = gold.factor_score(["suici_fm_a"]).try_cast("int")
    assert [r[0] for r in one.select(score).collect()] == [None, 1]
