"""Priority and study models: tuning, comparison, saving and loading (all rows made up)."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from casewise import presets as P
from casewise.operators import features, gold, models
from casewise.plans import lake
from casewise.plans.models import latest_year


@pytest.fixture(scope="module")
def cases(spark):
    rnd = random.Random(1)
    rows = []
    for i in range(160):
        y = int(rnd.random() < 0.4)
        flags = [int(rnd.random() < (0.6 if y else 0.2)) for _ in range(8)]
        rows.append((str(i), y, rnd.choice(["F", "M", None]), rnd.choice("ABC"),
                     rnd.choice([2019, 2020, None]), *flags, 3 * sum(flags[:4]), sum(flags),
                     rnd.randint(0, 2), rnd.randint(1, 12), rnd.randint(0, 6), rnd.randint(0, 9),
                     1 + 0.25 * sum(flags)))
    names = ["id", "Y", "sexo", "comuna", "year", *[f"{c}_bin" for c in P.TRIAGE_BIN_FLAGS],
             "puntaje_trastornos", "suma_factores_psicosociales", "metodos_utilizados",
             "mes_consulta", "dia_semana_consulta", "dias_desde_inicio", "peso"]
    return spark.createDataFrame(rows, names).withColumn("copies", features.weight_copies())


def test_mistyped_years_are_not_the_latest(spark):
    years = spark.createDataFrame([(2018.0,)] * 150 + [(2019.0,)] * 49 + [(2099.0,)], "y double")
    assert latest_year(years, "y") == 2019.0
    assert latest_year(years.filter("y > 2050"), "y") == 2099.0
    assert latest_year(years.limit(0), "y") is None


def test_an_empty_silver_leaves_the_former_one(spark, tmp_path):
    schema = ", ".join(f"{c} string" for c in P.CASE_COLUMNS)
    case = tuple({"id": "1", "edad": "30", "sexo": "F", "year": "2020"}.get(c)
                 for c in P.CASE_COLUMNS)
    good = spark.createDataFrame([case] * 3, schema)
    args = lake.clean.silver_lake, lake.clean.lake_row_kept(), str(tmp_path / "silver"), "test"
    _, audit = lake.publish_silver(good, *args)
    assert (audit["rows_in"], audit["rows_out"], audit["removed"]) == (3, 1, 2)
    with pytest.raises(lake.EmptyLayerError):
        lake.publish_silver(good.withColumn("id", F.lit("null")), *args)
    assert spark.read.parquet(str(tmp_path / "silver")).count() == 1


def test_codes_too_large_to_add_give_no_score(spark):
    row = spark.createDataFrame([("9223372036854775807", "9223372036854775807")],
                                "suici_fm_a string, plan_suici string")
    assert row.select(gold.factor_score(row.columns)).first()[0] is None
