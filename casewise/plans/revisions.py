"""Tables that follow the deliveries: the current version of each case, and area-year figures with
a log of every revision.

Both merge only deliveries that they have not merged before, in order of arrival, and go on after
a stop from the last finished merge.  All new deliveries are merged by one set of aggregations,
not one after the other, and give the same rows as if they had been.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casewise import presets as P
from casewise.plans import lake
from casewise.plans.common import cut_lineage, layer_path
from casewise.sources.steps import add_step, folders, not_merged, read_steps
from casewise.sources.tables import read_table

GROUP = ["comuna", "year"]
#: A case's greatest row in a delivery, comparing columns in table order, is known from these.
LEADING = P.CASE_COLUMNS[:P.CASE_COLUMNS.index("pac_hos") + 1]


def merge_current_cases(spark: SparkSession, cases: DataFrame, deliveries: DataFrame,
                        path: str) -> DataFrame:
    """Merge new ``deliveries`` (``batch_id``, ``received_at``) of ``cases`` into the layer at
    ``path``; returns one row per case id, the version of the latest delivery.

    A step holds one row for each case that its deliveries have.  Cases in several steps are
    reduced to their latest version on reading, so no step rewrites an earlier one.
    """
    new = cut_lineage(not_merged(spark, path, deliveries))
    if not new.isEmpty() or not folders(spark, path):
        add_step(spark, path, {"cases": lake.latest_versions(lake.delivered(cases, new)),
                               "merged": new.select("batch_id")})
    rows = read_steps(spark, path, "cases")
    return rows if len(folders(spark, path)) == 1 else lake.latest_versions(rows)


def current_cases_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current lake-Silver row per case id, kept as a layer that new deliveries update."""
    return merge_current_cases(spark, lake.case_reports(spark, tables_dir),
                               lake.registry(spark, tables_dir),
                               layer_path(spark, tables_dir, "current_cases_by_delivery"))


def arrived(rows: DataFrame) -> DataFrame:
    """Per case and delivery, where its greatest row counts (``place``: area, year and 1 if
    hospitalised) and ``arrival``, by which versions are ordered."""
    version = rows.groupBy("id", "received_at", "batch_id").agg(
        F.max(F.struct(*LEADING)).alias("v"))
    hospitalised = F.coalesce((F.col("v.pac_hos") == "1").cast("bigint"), F.lit(0).cast("bigint"))
    return version.select("id", F.struct("received_at", "batch_id").alias("arrival"), F.struct(
        F.col("v.comuna").alias("comuna"), F.col("v.year").alias("year"),
        hospitalised.alias("hospitalised")).alias("place"))


def revisions(versions: DataFrame, known: DataFrame, figures: DataFrame) -> DataFrame:
    """One row per delivery and group whose figures it changes, with new figures and differences.

    ``versions`` are new ones, ``known`` the current ones of earlier merges (both as from
    :func:`arrived`), ``figures`` the groups' figures so far.  A case moves out of the group of its
    version before and into that of the next.  A group's figures are the running sums of its
    moves, which are first added up per delivery.
    """
    before = known.select("id", F.col("arrival").alias("_known"))
    later = versions.join(before, "id", "left").filter(
        F.col("_known").isNull() | (F.col("arrival") > F.col("_known"))).drop("_known")
    touched = known.join(later.select("id").distinct(), "id", "left_semi")
    order = Window.partitionBy("id").orderBy("arrival")
    moves = (later.withColumn("new", F.lit(True))
             .unionByName(touched.withColumn("new", F.lit(False)))
             .withColumn("left", F.lag("place").over(order))
             .filter(F.col("new") & ~F.col("left").eqNullSafe(F.col("place"))))

    def move(place: str, sign: int):
        return F.struct(F.col(f"{place}.comuna").alias("comuna"), F.col(f"{place}.year").alias(
            "year"), F.lit(sign).cast("bigint").alias("cases"),
            (F.col(f"{place}.hospitalised") * sign).alias("hospitalised"))

    steps = F.when(F.col("left").isNull(), F.array(move("place", 1))).otherwise(
        F.array(move("place", 1), move("left", -1)))
    changed = moves.select("arrival", F.inline(steps)).groupBy("arrival", *GROUP).agg(
        F.sum("cases").alias("delta_casos"), F.sum("hospitalised").alias("delta_hospitalizados")
    ).filter("delta_casos != 0 or delta_hospitalizados != 0")
    # Figures so far stand before every delivery: their arrival is null.
    start = figures.select(*GROUP, F.col("total_casos").alias("delta_casos"),
                           F.col("total_hospitalizados").alias("delta_hospitalizados"))
    so_far = Window.partitionBy(*GROUP).orderBy(F.col("arrival").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return changed.unionByName(start, allowMissingColumns=True).withColumns({
        "total_casos": F.sum("delta_casos").over(so_far),
        "total_hospitalizados": F.sum("delta_hospitalizados").over(so_far),
    }).filter("arrival is not null").select(
        "arrival.batch_id", "arrival.received_at", *GROUP, "total_casos", "total_hospitalizados",
        "delta_casos", "delta_hospitalizados")


def merge_revisions(spark: SparkSession, cases: DataFrame, deliveries: DataFrame,
                    path: str) -> DataFrame:
    """Merge new ``deliveries`` of ``cases`` into the layer at ``path``; returns its whole log.

    Each step holds its part of the log, the touched cases' latest versions, and the figures of
    all groups after it."""
    new = cut_lineage(not_merged(spark, path, deliveries))
    done = folders(spark, path)
    if not new.isEmpty() or not done:
        versions = cut_lineage(arrived(lake.delivered(cases, new)))
        last = F.max_by("place", "arrival").alias("place")
        if done:
            known = read_steps(spark, path, "versions").groupBy("id").agg(
                F.max("arrival").alias("arrival"), last)
            figures = spark.read.parquet(f"{done[-1]}/figures")
        else:
            known = versions.limit(0)
            figures = spark.createDataFrame(
                [], "comuna string, year string, total_casos bigint, total_hospitalizados bigint")
        log = cut_lineage(revisions(versions, known, figures))
        changes = log.select(*GROUP, F.col("delta_casos").alias("total_casos"),
                             F.col("delta_hospitalizados").alias("total_hospitalizados"))
        add_step(spark, path, {
            "log": log,
            "versions": versions.groupBy("id").agg(F.max("arrival").alias("arrival"), last),
            "figures": figures.unionByName(changes).groupBy(*GROUP).agg(
                F.sum("total_casos").alias("total_casos"),
                F.sum("total_hospitalizados").alias("total_hospitalizados")),
            "merged": new.select("batch_id")})
    return read_steps(spark, path, "log")


def gold_revision_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every change that a delivery made to an area's yearly cases and hospitalisations."""
    return merge_revisions(spark, lake.case_reports(spark, tables_dir),
                           lake.registry(spark, tables_dir),
                           layer_path(spark, tables_dir, "gold_revisions"))
