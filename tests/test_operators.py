"""Operators on small rows built here, including dirty and edge rows.

All case rows below are made up for the tests.
"""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from casewise import presets as P
from casewise.functions.ranking import running_sums
from casewise.operators import (clean, features, gold, models, quality
                                )
from casewise.sources.delimited import choose_separator

HEADER = ["id", "edad", "sexo", "comuna", "year", "pac_hos", "prob_parej", "idea_suici",
          "tran_depre"]
DIRTY = [
    ("1", "25", "M", "Norte", "2019", "1", "1", "1", "1"),
    ("1", "25", "M", "Norte", "2019", "1", "1", "1", "1"),
    ("2", "17", " f ", "Norte", "2019", "2", "2", "2", "2"),
    ("3", "30,5", "F", "Norte", "2019", "1", "SD", "SD", "SD"),
    ("4", "-1", "F", "Sur", "2020", "1", "1", "2", "SD"),
    ("5", "40", "SD", "Sur", "2020", "2", "2", "2", "1"),
    ("6", "50", "M", "SD", "2020", "1", "1", "SD", "SD"),
    ("7", "SD", "F", "Sur", "2020", "1", "2", "2", "2"),
    ("8", "0", "F", "Sur", "2020", "SD", "2", "1", "1"),
    (None, "35", "M", "Sur", "2020", "1", "1", "1", "2"),
    (None, None, None, None, None, None, None, None, None),
]


def bronze(spark):
    rows = [tuple(r) + tuple(None for _ in range(len(P.CASE_COLUMNS) - len(HEADER)))
            for r in DIRTY]
    others = [c for c in P.CASE_COLUMNS if c not in HEADER]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in HEADER + others))
    return df.select(*P.CASE_COLUMNS)


def test_lake_silver_keeps_expected_ids(spark):
    silver = clean.silver_lake(bronze(spark))
    assert sorted(r["id"] for r in silver.collect()) == ["1", "2", "3", "5", "6", "8"]
    ages = {r["id"]: r["edad"] for r in silver.collect()}
    assert ages["3"] == 30.5


def test_study_silver_keeps_expected_rows(spark):
    silver = clean.silver_study(bronze(spark))
    assert sorted(str(r["id"]) for r in silver.collect()) == ["1", "2", "4", "None"]


def test_lake_summary_literal_arithmetic(spark):
    summary = gold.area_summary_coded(clean.silver_lake(bronze(spark)))
    rows = {(r["comuna"], r["year"]): r for r in summary.collect()}
    norte = rows[("Norte", "2019")]
    assert (norte["total_casos"], norte["total_hospitalizados"]) == (3, 4)
    assert norte["pct_hospitalizados"] == 133.33
    assert norte["casos_masculino"] == 0 and norte["casos_femenino"] == 0


def test_study_summary_counts_by_id_and_rows(spark):
    summary = gold.area_summary(clean.silver_study(bronze(spark)))
    rows = {(r["comuna"], r["year"]): r for r in summary.collect()}
    sur = rows[("Sur", 2020)]
    assert (sur["total_casos"], sur["total_hospitalizados"], sur["pct_hospitalizados"]) == \
        (1, 2, 200.0)
    norte = rows[("Norte", 2019)]
    assert norte["edad_promedio"] == 21.0 and norte["pct_hospitalizados"] == 50.0


def test_rejects_complete_the_silver_rows(spark):
    b = bronze(spark).withColumn("batch_id", F.lit(7).cast("bigint"))
    rejects = clean.lake_rejects(b)
    reasons = sorted(r["reason"] for r in rejects.collect())
    assert reasons.count("duplicate") == 1 and reasons.count("empty") == 1
    assert rejects.count() + clean.silver_lake(bronze(spark)).count() == len(DIRTY)


def test_quality_suite_on_empty_table(spark):
    empty = bronze(spark).limit(0)
    rows = {r["expectation"]: r for r in quality.run_suite(empty).collect()}
    assert rows["id_unique"]["success"]
    assert not rows["row_count_greater_than_zero"]["success"]
    assert all(r["ratio"] == 0.0 for r in rows.values())


def test_uniqueness_counts_null_once(spark):
    df = spark.createDataFrame([("1",), ("2",), (None,)], "id string")
    got = quality.expectation_results(df, [("u", "unique", "id", None, None)]).first()
    assert got["passed_rows"] == 3 and got["success"]
    df2 = spark.createDataFrame([("1",), (None,), (None,)], "id string")
    assert not quality.expectation_results(df2, [("u", "unique", "id", None, None)]).first()[
        "success"]


def test_separator_choice():
    assert choose_separator("a;b,c") == ";"
    assert choose_separator("abc") == ";"
    assert choose_separator("a|b|c,d") == "|"


def test_running_sums_match_brute_force(spark):
    rnd = random.Random(3)
    rows = [(g, float(v), rnd.randint(0, 5)) for g in ("a", "b")
            for v in rnd.sample(range(1000), 300)]
    df = spark.createDataFrame(rows, "g string, v double, w long")
    got = {(r["g"], r["v"]): r["w_through"]
           for r in running_sums(df, ["g"], "v", ["w"], descending=True, buckets=16).collect()}
    for g, v, _ in rows:
        expect = sum(w for g2, v2, w in rows if g2 == g and v2 >= v)
        assert got[(g, v)] == expect


def test_replicate_rounds_half_to_even(spark):
    df = spark.createDataFrame([(1.0,), (2.5,), (7.25,), (2.75,), (3.5,)], "peso double")
    got = sorted(r["n"] for r in features.replicate_by_weight(df).groupBy("peso").count()
                 .withColumnRenamed("count", "n").collect())
    assert got == sorted([1, 2, 7, 3, 4])


def test_silver_of_some_columns_has_the_rows_of_whole_silver(spark):
    wanted = ["edad", "sexo", "year"]
    for silver in (clean.silver_lake, clean.silver_study):
        whole = silver(bronze(spark)).select(wanted)
        some = silver(bronze(spark), only=wanted)
        assert some.columns == wanted
        assert sorted(map(str, some.collect())) == sorted(map(str, whole.collect()))


def test_markers_that_look_like_numbers_are_no_ages(spark):
    rows = spark.createDataFrame([("a", "99"), ("b", "7,5"), ("c", "-1")], "id string, edad string")
    got = clean.lake_clean_values(rows, ["id", "edad"], markers=["99"]).collect()
    assert [r["edad"] for r in got] == [None, 7.5, None]


def test_clusters_are_fitted_on_distinct_vectors_with_their_rows(spark):
    rows = spark.createDataFrame([(0.0,)] * 30 + [(1.0,)] * 10 + [(9.0,)] * 2, "x double")
    assert sorted(r["_rows"] for r in models.weighted_points(rows, ["x"]).collect()) == [2, 10, 30]
    labelled, cost, model = models.kmeans_labels(models.assemble(rows, ["x"]), 2, ["x"])
    assert math.isclose(cost, 7.5) and labelled.filter("cluster = 0").count() == 40
    assert sorted(float(c[0]) for c in model.clusterCenters()) == [0.25, 9.0]


def test_rows_with_nulls_in_other_places_are_no_copies(spark):
    rows = spark.createDataFrame(
        [("a", "x", None, 1), ("a", None, "x", 1), ("a", "null", "x", 1), ("a", None, "x", 2)],
        "id string, p string, q string, batch_id long")
    profile = quality.profile_table(rows, ["id", "p", "q"]).first()
    assert (profile["duplicate_rows"], profile["duplicate_content_rows"]) == (0, 1)
    assert quality.duplicate_ids(rows, ["id", "p", "q"]).first()["n_versions"] == 3
