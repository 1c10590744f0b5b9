"""Layers that follow the deliveries, against plain Python; merged at once and after a stop."""

import pytest
from pyspark.sql import functions as F

from casewise.plans import lake, revisions
from casewise.sources import steps


def plain_history(rows):
    """The revisions of delivered rows, one delivery after the other."""
    rows = sorted(rows, key=lambda r: (r["received_at"], r["batch_id"]))
    current, figures, out = {}, {}, set()
    for arrival in sorted({(r["received_at"], r["batch_id"]) for r in rows}):
        greatest = {}
        for row in rows:
            if (row["received_at"], row["batch_id"]) == arrival:
                key = [(row[c] is not None, row[c]) for c in revisions.LEADING]
                greatest[row["id"]] = max(greatest.get(row["id"], (key, row)), (key, row),
                                          key=lambda pair: pair[0])
        before = dict(figures)
        for case, (_, row) in greatest.items():
            for version, sign in ((current.get(case), -1), (row, 1)):
                if version is not None:
                    group = version["comuna"], version["year"]
                    n, h = figures.get(group, (0, 0))
                    figures[group] = n + sign, h + sign * (version["pac_hos"] == "1")
            current[case] = row
        for group, (n, h) in figures.items():
            old = before.get(group, (0, 0))
            if (n, h) != old:
                out.add((arrival[1], arrival[0], *group, n, h, n - old[0], h - old[1]))
    return out


@pytest.fixture(scope="module")
def tables(spark, small_dir):
    """All delivered cases and the deliveries."""
    return lake.case_reports(spark, small_dir).cache(), lake.registry(spark, small_dir).cache()


def halves(deliveries):
    middle = deliveries.approxQuantile("batch_id", [0.5], 0)[0]
    # By number, not by arrival, so some deliveries are merged after later ones.
    return deliveries.filter(F.col("batch_id") <= middle)


def test_revisions_equal_merging_one_by_one(spark, tables, tmp_path):
    cases, deliveries = tables
    log = revisions.merge_revisions(spark, cases, deliveries, str(tmp_path / "log"))
    expected = plain_history(lake.delivered(cases, deliveries).collect())
    assert {tuple(r) for r in log.collect()} == expected and len(expected) == log.count() > 60
    again = revisions.merge_revisions(spark, cases, deliveries, str(tmp_path / "log"))
    assert {tuple(r) for r in again.collect()} == expected


def test_a_later_merge_goes_on_from_the_figures(spark, tables, tmp_path):
    cases, deliveries = tables
    path = str(tmp_path / "log")
    early = deliveries.orderBy("received_at", "batch_id").limit(deliveries.count() // 2)
    revisions.merge_revisions(spark, cases, early, path)
    log = revisions.merge_revisions(spark, cases, deliveries, path)
    assert len(steps.folders(spark, path)) == 2
    assert {tuple(r) for r in log.collect()} == plain_history(
        lake.delivered(cases, deliveries).collect())


def test_figures_count_the_current_cases_whatever_the_order(spark, tables, tmp_path):
    cases, deliveries = tables
    path, log_path = str(tmp_path / "cases"), str(tmp_path / "log")
    for part in (halves(deliveries), deliveries):
        current = revisions.merge_current_cases(spark, cases, part, path)
        log = revisions.merge_revisions(spark, cases, part, log_path)
    whole = lake.latest_versions(lake.delivered(cases, deliveries))
    assert current.exceptAll(whole).isEmpty() and current.count() == whole.count()
    summed = log.groupBy("comuna", "year").agg(F.sum("delta_casos"), F.sum("delta_hospitalizados"))
    counted = whole.groupBy("comuna", "year").agg(
        F.count(F.lit(1)), F.count_if(F.col("pac_hos") == "1"))
    assert {tuple(r) for r in summed.collect() if r[2]} == {tuple(r) for r in counted.collect()}


def test_a_stopped_step_is_taken_again(spark, tables, tmp_path, monkeypatch):
    cases, deliveries = tables
    path = str(tmp_path / "cases")
    broken = spark.range(1).select(F.raise_error(F.lit("stopped")).cast("long").alias("batch_id"))
    with pytest.raises(Exception, match="stopped"):
        steps.add_step(spark, path, {"cases": lake.latest_versions(
            lake.delivered(cases, deliveries)), "merged": broken})
    assert steps.folders(spark, path) == []
    assert revisions.merge_current_cases(spark, cases, deliveries, path).count() > 0


def test_without_deliveries_there_are_no_rows(spark, tables, tmp_path):
    cases, deliveries = tables
    none = deliveries.limit(0)
    assert revisions.merge_revisions(spark, cases, none, str(tmp_path / "a")).isEmpty()
    assert revisions.merge_current_cases(spark, cases, none, str(tmp_path / "b")).isEmpty()
