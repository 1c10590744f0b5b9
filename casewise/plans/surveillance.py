"""Surveillance jobs: corrections of cases between deliveries, endemic channels per area and
frequent combinations of risk factors."""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence
from datetime import timedelta

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from casewise import presets as P
from casewise.functions.dates import VALID_YEARS, parse_dayfirst
from casewise.functions.text import flag_yes
from casewise.plans import lake
from casewise.plans.common import cut_lineage
from casewise.plans.study import study_silver
from casewise.sources.tables import read_table

# How many years before a month its channel covers.
CHANNEL_YEARS = 5
# Weeks count as complete once they are so old.
COMPLETE_AFTER = timedelta(weeks=52)
# Flags whose subsets are counted in one shuffle.
STEP_FLAGS = 5


def plain_decimal(value: Column) -> Column:
    """A double as text without exponent or trailing zeros: 30.0 gives '30', 25.7 gives '25.7'."""
    text = value.cast("string")
    wide = F.regexp_replace(F.format_string("%.18f", value), r"\.?0+$", "")
    return F.when(text.contains("E"), wide).otherwise(F.regexp_replace(text, r"\.0$", ""))


def corrections(delivered: DataFrame, cols: Sequence[str] = P.CASE_COLUMNS,
                key: str = "id") -> DataFrame:
    """One row per value of a case that differs from the delivery before.

    ``delivered`` holds cleaned rows with ``batch_id`` and ``received_at``.  A case's version in
    a delivery is its greatest row there, found by one aggregation; only these versions, at most
    one per delivery, are put in order.  A first version logs nothing.
    """
    versions = delivered.groupBy(key, "received_at", "batch_id").agg(
        F.max(F.struct(*cols)).alias("now"))
    order = Window.partitionBy(key).orderBy("received_at", "batch_id")
    pairs = versions.withColumn("before", F.lag("now").over(order)).filter(
        F.col("before").isNotNull() & (F.col("before") != F.col("now")))
    types = dict(delivered.dtypes)

    def text(version: str, c: str) -> Column:
        value = F.col(f"{version}.{c}")
        return plain_decimal(value) if types[c] == "double" else value.cast("string")

    fields = F.array(*[F.struct(F.lit(c).alias("field"), text("before", c).alias("old_value"),
                                text("now", c).alias("new_value")) for c in cols if c != key])
    changed = F.filter(fields, lambda f: ~f["old_value"].eqNullSafe(f["new_value"]))
    return pairs.select(key, "batch_id", "received_at", F.inline(changed))


def case_correction_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every change of a case between deliveries, field by field, with old and new value."""
    return corrections(lake.delivered_cases(spark, tables_dir))


@F.pandas_udf(StringType())
def area_name(names: pd.Series) -> pd.Series:
    """Composed Unicode, upper case, single inner spaces; null when nothing or 'SD' is left."""
    def clean(name: str | None) -> str | None:
        text = " ".join(unicodedata.normalize("NFC", name or "").upper().split())
        return None if text in ("", "SD") else text

    return names.map(clean, na_action=None)


def endemic_channel(cases: DataFrame) -> DataFrame:
    """Each area's monthly cases and where they lie among the same month of the years before.

    ``cases`` has ``comuna`` and ``fec_con``.  Rows are counted per spelling and month first, so
    names are cleaned once per spelling and month.  What an area needs later is one map from
    month to count, which the range of valid years bounds.
    """
    day = parse_dayfirst("fec_con")
    months = cases.select("comuna", F.trunc(day, "month").alias("month")).filter(
        F.year("month").between(*VALID_YEARS) & F.col("comuna").isNotNull())
    spelled = months.groupBy("comuna", "month").agg(F.count(F.lit(1)).alias("cases"))
    counts = cut_lineage(spelled.select(area_name("comuna").alias("comuna"), "month", "cases")
                         .filter(F.col("comuna").isNotNull())
                         .groupBy("comuna", "month").agg(F.sum("cases").alias("cases")))
    first, last = counts.agg(F.add_months(F.min("month"), 12 * CHANNEL_YEARS),
                             F.max("month")).first()
    n_months = (last.year - first.year) * 12 + last.month - first.month + 1 if first else 0
    areas = counts.groupBy("comuna").agg(
        F.map_from_entries(F.collect_list(F.struct("month", "cases"))).alias("by_month"))
    every = areas.withColumn("at", F.explode(F.sequence(F.lit(0), F.lit(max(n_months, 1) - 1))))
    every = every.filter(F.lit(n_months > 0)).withColumn(
        "month", F.add_months(F.lit(first).cast("date"), F.col("at")))

    def count(years_before: int) -> Column:
        return F.coalesce(F.try_element_at(
            "by_month", F.add_months("month", -12 * years_before)), F.lit(0).cast("bigint"))

    past = F.sort_array(F.array(*[count(y) for y in range(1, CHANNEL_YEARS + 1)]))
    placed = every.select("comuna", "month", count(0).alias("cases"), past.alias("past")).select(
        "comuna", "month", "cases", F.col("past")[1].alias("q1"), F.col("past")[2].alias("median"),
        F.col("past")[3].alias("q3"))
    zone = (F.when(F.col("cases") <= F.col("q1"), "exito")
            .when(F.col("cases") <= F.col("median"), "seguridad")
            .when(F.col("cases") <= F.col("q3"), "alerta").otherwise("epidemia"))
    return placed.withColumn("zone", zone)


def endemic_channel_by_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The endemic channel of every area over the current version of each case."""
    return endemic_channel(lake.current_cases(spark, tables_dir))


def nowcast(delivered: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Cases per area and recent week, and how many there will be once late files are in.

    ``delivered`` holds cleaned rows with ``batch_id`` and ``received_at``; ``deliveries`` also has
    ``week_start``.  A case counts in the first delivery that holds it.  ``completeness`` is the
    share of cases of complete weeks that had arrived when their week was as old as this one is
    now.  Weeks that start after the last arrival are of negative age and have none.

    Delays are counted by the youngest incomplete week that is old enough for them, so what leaves
    the aggregation is one number for each such week, at most one for each day of a year.
    """
    # Of equal deliveries the greatest row counts, comparing columns in table order; these decide.
    row = F.struct("edad", "sexo", "comuna")
    first = delivered.groupBy("id", "received_at", "batch_id").agg(F.max(row).alias("row")).groupBy(
        "id").agg(F.min(F.struct("received_at", "batch_id", "row")).alias("v"))
    midnight = F.col("week_start").cast("timestamp_ntz")
    now = deliveries.agg(F.max(F.col("received_at").cast("timestamp_ntz"))).first()[0]
    weeks = deliveries.select("batch_id", "week_start")
    cases = cut_lineage(first.select("v.batch_id", "v.received_at", "v.row.comuna").join(
        weeks, "batch_id").filter("week_start is not null").groupBy(
        "comuna", "week_start", "received_at").agg(F.count(F.lit(1)).alias("n")))
    age = F.lit(now).cast("timestamp_ntz") - midnight
    recent = cases.filter(age < F.lit(COMPLETE_AFTER))
    ages = sorted(r[0] for r in recent.select(age).distinct().collect())
    shares = dict.fromkeys(ages)
    if ages:
        delay = F.col("received_at").cast("timestamp_ntz") - midnight
        place = F.size(F.filter(F.array(*map(F.lit, ages)), lambda a: a < delay))
        arrived = dict(cases.filter(age >= F.lit(COMPLETE_AFTER)).groupBy(place).agg(
            F.sum("n")).collect())
        total, so_far = sum(arrived.values()), 0
        for at, known in enumerate(ages):
            so_far += arrived.get(at, 0)
            shares[known] = so_far / total if total else None
    table = delivered.sparkSession.createDataFrame(
        list(shares.items()), "age interval day to second, completeness double")
    counts = recent.groupBy("comuna", "week_start").agg(F.sum("n").alias("n")).select(
        area_name("comuna").alias("comuna"), "week_start", "n").groupBy(
        "comuna", "week_start").agg(F.sum("n").alias("reported"))
    return counts.withColumn("age", age).join(F.broadcast(table), "age").select(
        "comuna", "week_start", "reported", "completeness",
        F.try_divide("reported", "completeness").alias("expected"))


def weekly_case_nowcast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reported and expected cases of every area's incomplete weeks."""
    return nowcast(lake.delivered_cases(spark, tables_dir),
                   read_table(spark, tables_dir, "intake_batches"))


def factor_combinations(cases: DataFrame, factors: Sequence[str], outcome: Column,
                        least_percent: int = 1) -> DataFrame:
    """All sets of ``factors`` that at least ``least_percent`` of the rows have, with the rate of
    ``outcome`` among these rows and its lift over the rate of all rows.

    Rows are first counted per profile, a number with one bit per factor.  A set's count is the
    sum over all profiles that contain it.  These sums are built a few factors at a time: each
    row passes its counts on to the subsets of these factors, and equal results are added
    before the next step.  So no step holds more rows than there are profiles possible
    (2^20 for 20 factors), however many cases there are.
    """
    names = sorted(factors)
    profile = F.lit(0)
    for bit, name in enumerate(names):
        profile = profile.bitwiseOR(F.shiftleft(flag_yes(name), bit))
    sums = [F.sum("n").alias("n"), F.sum("hits").alias("hits")]
    profiles = cut_lineage(cases.select(
        profile.alias("profile"), F.lit(1).cast("bigint").alias("n"),
        F.coalesce(outcome.cast("bigint"), F.lit(0)).alias("hits")).groupBy("profile").agg(*sums))
    total = profiles.agg(*sums).first()
    found = profiles
    for at in range(0, len(names), STEP_FLAGS):
        every = (1 << STEP_FLAGS) - 1
        own = F.shiftright("profile", at).bitwiseAND(F.lit(every))
        subsets = F.filter(F.sequence(F.lit(0), F.lit(every)),
                           lambda s: s.bitwiseAND(own) == s)
        found = (found.select("profile", "n", "hits", own.alias("own"),
                              F.explode(subsets).alias("part"))
                 .select((F.col("profile") - F.shiftleft("own", at)
                          + F.shiftleft("part", at)).alias("profile"), "n", "hits")
                 .groupBy("profile").agg(*sums))
    n_rows, n_hits = total["n"] or 0, total["hits"] or 0
    frequent = found.filter((F.col("profile") != 0) & (100 * F.col("n") >= least_percent * n_rows))
    label = F.concat_ws(",", *[F.when(F.col("profile").bitwiseAND(F.lit(1 << bit)) != 0, name)
                               for bit, name in enumerate(names)])
    rate = F.col("hits") / F.col("n")
    lift = rate / F.lit(n_hits / n_rows) if n_hits else F.lit(None).cast("double")
    return frequent.select(
        label.alias("factors"), F.bit_count("profile").cast("int").alias("n_factors"), "n",
        (F.col("n") / F.lit(max(n_rows, 1))).alias("support"), F.col("hits").alias("n_hospitalised"),
        rate.alias("rate"), lift.alias("lift"))


def risk_factor_combinations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequent combinations of the 20 factors in study Silver and how often their cases are
    hospitalised."""
    return factor_combinations(study_silver(spark, tables_dir), P.FACTOR_FLAGS,
                               F.col("pac_hos") == 1)
