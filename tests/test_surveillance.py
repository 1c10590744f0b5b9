"""Surveillance jobs against plain Python on small rows, all made up for the tests."""

import random
from datetime import date, datetime, timedelta
from itertools import combinations

from pyspark.sql import functions as F

from casewise.plans import lake, surveillance


def test_corrections_follow_the_order_of_arrival(spark):
    day = [datetime(2024, 1, d) for d in range(1, 6)]
    rows = [("a", 30.0, "M", 2, day[0]), ("a", 25.7, "M", 1, day[1]), ("a", 25.7, "M", 3, day[2]),
            ("a", 25.7, None, 4, day[3]), ("a", 30.0, "M", 5, day[4]), ("a", 1.0, "A", 5, day[4]),
            ("b", 1.0, None, 1, day[1]), ("c", None, "x", 1, day[1]), ("c", 0.0, "X", 3, day[2])]
    got = surveillance.corrections(spark.createDataFrame(
        rows, "id string, edad double, sexo string, batch_id long, received_at timestamp"),
        ("id", "edad", "sexo"))
    assert sorted(map(repr, ((r[0], r[1], *r[3:]) for r in got.collect()))) == sorted(map(repr, [
        ("a", 1, "edad", "30", "25.7"), ("a", 4, "sexo", "M", None), ("a", 5, "sexo", None, "M"),
        ("a", 5, "edad", "25.7", "30"), ("c", 3, "edad", None, "0"), ("c", 3, "sexo", "x", "X")]))


def test_corrections_lead_to_the_current_cases(spark, small_dir):
    log = surveillance.case_correction_log(spark, small_dir)
    last = log.groupBy("id", "field").agg(F.max_by(
        F.struct("new_value"), F.struct("received_at", "batch_id")).alias("v"))
    current = lake.current_cases(spark, small_dir).select("id", "pac_hos", "tip_cas", "year")
    for field in ("pac_hos", "tip_cas", "year"):
        changed = last.filter(F.col("field") == field).join(current, "id")
        assert changed.filter(~F.col("v.new_value").eqNullSafe(F.col(field))).count() == 0
    assert last.count() > 0


def test_endemic_channel(spark):
    rows = [("Bogotá", f"5/3/{2011 + i}") for i, n in enumerate((4, 1, 3, 0, 2))
            for _ in range(n)]
    rows += [(" bogotá ", "2016-03-09")] * 3 + [("la  paz", "1/2/2011"), ("SD", "1/3/2016")]
    rows += [(None, "1/3/2016"), ("la paz", "31/02/2016"), ("la paz", "1/1/2099")]
    got = surveillance.endemic_channel(spark.createDataFrame(rows, "comuna string, fec_con string"))
    found = {(r["comuna"], r["month"]): tuple(r)[2:] for r in got.collect()}
    assert found == {
        ("BOGOTÁ", date(2016, 2, 1)): (0, 0, 0, 0, "exito"),
        ("BOGOTÁ", date(2016, 3, 1)): (3, 1, 2, 3, "alerta"),
        ("LA PAZ", date(2016, 2, 1)): (0, 0, 0, 0, "exito"),
        ("LA PAZ", date(2016, 3, 1)): (0, 0, 0, 0, "exito")}


def test_endemic_channel_of_a_short_history_is_empty(spark):
    for rows in ([], [("x", "1/1/2020"), ("x", "1/1/2021")]):
        cases = spark.createDataFrame(rows, "comuna string, fec_con string")
        assert surveillance.endemic_channel(cases).collect() == []


def test_factor_combinations_match_counting_every_set(spark):
    random.seed(3)
    names = list("gfedcba")
    rows = [tuple(random.choice(["1", "1 ", "2", None]) for _ in names)
            + (random.choice([1, 2, None]),) for _ in range(300)]
    schema = ", ".join(f"{n} string" for n in names) + ", out int"
    got = surveillance.factor_combinations(spark.createDataFrame(rows, schema), names,
                                           F.col("out") == 1, least_percent=5)
    has = [({n for n, v in zip(names, r) if v and v.strip() == "1"}, r[-1] == 1) for r in rows]
    share = sum(hit for _, hit in has) / len(rows)
    expected = {}
    for size in range(1, len(names) + 1):
        for wanted in combinations(sorted(names), size):
            hits = [hit for own, hit in has if own.issuperset(wanted)]
            if 100 * len(hits) >= 5 * len(rows):
                rate = sum(hits) / len(hits)
                expected[",".join(wanted)] = (size, len(hits), len(hits) / len(rows), sum(hits),
                                              rate, rate / share)
    found = {r["factors"]: tuple(r)[1:] for r in got.collect()}
    assert found.keys() == expected.keys()
    for key, values in expected.items():
        assert all(abs(a - b) < 1e-9 for a, b in zip(found[key], values))
    empty = spark.createDataFrame([], schema)
    assert surveillance.factor_combinations(empty, names, F.col("out") == 1).collect() == []


def test_nowcast_equals_counting_by_hand(spark):
    random.seed(5)
    monday = date(2023, 1, 2)
    deliveries = []
    for number in range(120):
        week = monday + timedelta(weeks=random.randrange(90))
        late = timedelta(days=random.choice([8, 9, 15, 40, 200]), hours=random.randrange(24))
        deliveries.append((number, week, datetime(week.year, week.month, week.day) + late))
    rows = []
    for _ in range(900):
        number, _, received = random.choice(deliveries)
        rows.append((str(random.randrange(500)), float(random.randrange(3)), "M", random.choice(
            ["Sur", " sur ", "Norte", None, "SD"]), number, received))
    found = surveillance.nowcast(
        spark.createDataFrame(rows, "id string, edad double, sexo string, comuna string, "
                                    "batch_id long, received_at timestamp_ntz"),
        spark.createDataFrame(deliveries, "batch_id long, week_start date, "
                                          "received_at timestamp_ntz")).collect()
    weeks = {n: datetime(w.year, w.month, w.day) for n, w, _ in deliveries}
    now = max(r for *_, r in deliveries)
    first = {}
    for case, age, _, area, number, received in rows:
        old = first.get(case)
        version = (age, area is not None, area or "")
        if old is None or (received, number) < old[0]:
            first[case] = (received, number), version
        elif (received, number) == old[0]:
            first[case] = old[0], max(old[1], version)
    delays = [r - weeks[n] for (r, n), _ in first.values() if now - weeks[n] >= timedelta(364)]
    expected = {}
    for (_, number), (_, _, area) in first.values():
        if now - weeks[number] < timedelta(364):
            name = {"SUR": "SUR", "NORTE": "NORTE"}.get(area.strip().upper())
            key = name, weeks[number].date()
            expected[key] = expected.get(key, 0) + 1
    assert {(r["comuna"], r["week_start"]): r["reported"] for r in found} == expected and delays
    for r in found:
        start = datetime(r["week_start"].year, r["week_start"].month, r["week_start"].day)
        share = sum(d <= now - start for d in delays) / len(delays)
        assert r["completeness"] == share
        assert r["expected"] == (r["reported"] / share if share else None)


def test_nowcast_without_cases_or_complete_weeks(spark):
    schema = "id string, edad double, sexo string, comuna string, batch_id long, " \
             "received_at timestamp_ntz"
    known = "batch_id long, week_start date, received_at timestamp_ntz"
    none = spark.createDataFrame([], schema)
    assert surveillance.nowcast(none, spark.createDataFrame([], known)).collect() == []
    at = datetime(2024, 1, 20)
    one = surveillance.nowcast(spark.createDataFrame([("a", 1.0, "M", "x", 1, at)], schema),
                               spark.createDataFrame([(1, date(2024, 1, 8), at)], known))
    assert [tuple(r) for r in one.collect()] == [("X", date(2024, 1, 8), 1, None, None)]
