"""Data-quality expectations, the quality gate, row audits and table/column profiles.

All expectations of a suite are evaluated in one aggregation (one scan of the input, one
shuffle for the distinct count), then turned into one result row each with ``inline``.
A check's ratio is passing rows over all rows, so a null fails a range or set check.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casewise import presets as P
from casewise.functions.numeric import round_half_even
from casewise.functions.text import parse_whole, strip_ws

log = logging.getLogger(__name__)

RESULT_COLUMNS = ("expectation", "passed_rows", "total_rows", "ratio", "success")


class QualityGateError(RuntimeError):
    """Raised when a gated run has failed expectations."""


def prepare_for_checks(df: DataFrame) -> DataFrame:
    """Trim the checked text columns, read id, edad and year as whole numbers, upper-case sex."""
    exprs = {}
    for c in ("id", "edad", "year"):
        if c in df.columns:
            exprs[c] = parse_whole(c)
    for c in ("evento", "tip_cas"):
        if c in df.columns:
            exprs[c] = F.trim(F.col(c))
    if "sexo" in df.columns:
        exprs["sexo"] = F.upper(F.trim(F.col("sexo")))
    return df.withColumns(exprs)


def _passed(kind: str, column: str | None, arg) -> Column:
    if kind == "row_count":
        return F.count(F.lit(1))
    c = F.col(column)
    if kind == "not_null":
        return F.count(c)
    if kind == "unique":
        return F.count_distinct(c) + F.max(c.isNull().cast("int")).cast("bigint")
    if kind == "between":
        lo, hi = arg
        return F.count_if(c.between(lo, hi))
    if kind == "in_set":
        return F.count_if(c.isin(list(arg)))
    if kind == "equal":
        return F.count_if(c == F.lit(arg))
    raise ValueError(kind)


def expectation_results(df: DataFrame, checks=P.QUALITY_EXPECTATIONS,
                        group_cols: Sequence[str] = ()) -> DataFrame:
    """Evaluate ``checks`` in one aggregation; one row per (group, expectation).

    Empty input gives total 0 and ratio 0.0; uniqueness then passes (0 distinct of 0 rows).
    """
    aggs = [F.count(F.lit(1)).alias("_total")]
    for i, (_, kind, column, arg, _) in enumerate(checks):
        aggs.append(F.coalesce(_passed(kind, column, arg), F.lit(0)).cast("bigint")
                    .alias(f"_p{i}"))
    agg = df.groupBy(*group_cols).agg(*aggs) if group_cols else df.agg(*aggs)
    rows = []
    for i, (name, kind, _, arg, mostly) in enumerate(checks):
        passed = F.col(f"_p{i}")
        total = F.col("_total")
        ratio = F.when(total == 0, F.lit(0.0)).otherwise(passed / total)
        if kind == "row_count":
            success = passed >= F.lit(arg)
        elif kind == "unique":
            success = passed == total
        else:
            success = ratio >= F.lit(mostly)
        rows.append(F.struct(F.lit(name).alias("expectation"), passed.alias("passed_rows"),
                             total.alias("total_rows"), ratio.alias("ratio"),
                             success.alias("success")))
    return agg.select(*group_cols, F.inline(F.array(*rows)))


def run_suite(df: DataFrame, checks=P.QUALITY_EXPECTATIONS) -> DataFrame:
    """Cast and trim, then evaluate every expectation: one result row each."""
    return expectation_results(prepare_for_checks(df), checks)


def quality_by_group(df: DataFrame, group_col: str, checks=P.QUALITY_EXPECTATIONS) -> DataFrame:
    """The suite evaluated separately for each value of ``group_col`` (e.g. a delivery)."""
    return expectation_results(prepare_for_checks(df), checks, [group_col])


def gate_summary(results: DataFrame) -> dict:
    """How many expectations were evaluated and passed, whether all did, and which failed.

    The result table has one row per expectation, so collecting it is bounded.
    """
    rows = results.select("expectation", "success").collect()
    failed = sorted(r["expectation"] for r in rows if not r["success"])
    return {"evaluated": len(rows), "passed": len(rows) - len(failed),
            "success": not failed, "failed": failed}


def enforce_gate(summary: dict, on_fail: str = "raise") -> None:
    """Raise naming the failed expectations, or warn and continue."""
    if not summary["success"]:
        message = f"quality gate failed: {', '.join(summary['failed'])}"
        if on_fail == "raise":
            raise QualityGateError(message)
        log.warning(message)


def quality_gate(results: DataFrame, on_fail: str = "raise") -> dict:
    """Summarise a result table and enforce it."""
    summary = gate_summary(results)
    enforce_gate(summary, on_fail)
    return summary


def row_audit(rows_in: int, rows_out: int, stage: str = "silver") -> dict:
    """Rows in, out and removed for one stage."""
    return {"stage": stage, "rows_in": rows_in, "rows_out": rows_out,
            "removed": rows_in - rows_out}


def profile_columns(df: DataFrame, markers: Sequence[str] = P.PROFILE_MARKERS) -> DataFrame:
    """Per column: type, nulls, no-data markers, distinct non-null values, percent missing.

    The table is unpivoted to (column, value) and aggregated per distinct value first, so the
    shuffle carries one row per distinct value and column rather than one per cell.
    """
    fields = df.schema.fields
    types = {f.name: f.dataType.simpleString() for f in fields}
    text_cols = {f.name for f in fields if f.dataType.typeName() == "string"}
    cells = df.select(F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.col(f.name).cast("string").alias("value"),
                 F.lit(f.name in text_cols).alias("is_text"))
        for f in fields])).alias("cell")).select("cell.*")
    per_value = cells.groupBy("column_name", "value", "is_text").agg(
        F.count(F.lit(1)).alias("n"))
    is_marker = F.col("is_text") & F.upper(strip_ws(F.col("value"))).isin(list(markers))
    per_col = per_value.groupBy("column_name").agg(
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("nulls"),
        F.sum(F.when(is_marker, F.col("n")).otherwise(0)).alias("markers"),
        F.count("value").alias("distinct_values"),
        F.sum("n").alias("_rows"),
    )
    type_map = F.create_map(*[x for name, t in types.items() for x in (F.lit(name), F.lit(t))])
    out = per_col.select(
        "column_name",
        F.element_at(type_map, F.col("column_name")).alias("data_type"),
        F.col("nulls").cast("bigint").alias("nulls"),
        F.col("markers").cast("bigint").alias("markers"),
        F.col("distinct_values").cast("bigint").alias("distinct_values"),
        (F.col("nulls") + F.col("markers")).cast("bigint").alias("total_missing"),
        round_half_even((F.col("nulls") + F.col("markers")) * F.lit(100.0) / F.col("_rows"), 1)
        .alias("pct_missing"),
    )
    return out.orderBy(F.col("pct_missing").desc(), F.col("column_name").asc())


def text_digest(texts: Sequence[Column]) -> Column:
    """SHA-256 that stands for a row's texts, nulls included, where rows are compared."""
    return F.unhex(F.sha2(F.to_json(F.array(*texts)), 256))


def profile_table(df: DataFrame, content_cols: Sequence[str]) -> DataFrame:
    """Rows, columns and surplus duplicates over all columns and over ``content_cols``.

    Distinct rows are found by two stacked aggregations: all columns first, then the content
    columns over that already-reduced result.  The text columns of the content are compared by
    a digest, so that they aren't shuffled.
    """
    other = [c for c in df.columns if c not in content_cols]
    text = [c for c in content_cols if df.schema[c].dataType.typeName() == "string"]
    keys = [*[c for c in content_cols if c not in text], "_text"]
    full = df.select(*keys[:-1], *other, text_digest([F.col(c) for c in text]).alias("_text")) \
        .groupBy(*keys, *other).agg(F.count(F.lit(1)).alias("_n"))
    content = full.groupBy(*keys).agg(F.count(F.lit(1)).alias("_variants"),
                                              F.sum("_n").alias("_rows"))
    agg = content.agg(F.sum("_rows").alias("n_rows"), F.sum("_variants").alias("distinct_all"),
                      F.count(F.lit(1)).alias("distinct_content"))
    n = F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint")
    return agg.select(
        n.alias("n_rows"),
        F.lit(len(df.columns)).cast("int").alias("n_columns"),
        (n - F.coalesce(F.col("distinct_all"), F.lit(0))).cast("bigint").alias("duplicate_rows"),
        (n - F.col("distinct_content")).cast("bigint").alias("duplicate_content_rows"),
    )


def duplicate_ids(df: DataFrame, content_cols: Sequence[str], id_col: str = "id",
                  batch_col: str = "batch_id") -> DataFrame:
    """Ids carried by more than one row, with distinct versions and batches they span."""
    trimmed = df.select(
        F.trim(F.col(id_col)).alias("_id"),
        text_digest([F.trim(F.col(c)) for c in content_cols]).alias("_content"),
        F.col(batch_col).alias("_batch"))
    trimmed = trimmed.filter(F.col("_id").isNotNull() & (F.col("_id") != ""))
    reduced = trimmed.groupBy("_id", "_content", "_batch").agg(F.count(F.lit(1)).alias("_n"))
    out = reduced.groupBy("_id").agg(
        F.sum("_n").alias("n_rows"),
        F.count_distinct("_content").alias("n_versions"),
        F.count_distinct("_batch").alias("n_batches"),
        F.min("_batch").alias("min_batch_id"),
        F.max("_batch").alias("max_batch_id"),
    ).filter(F.col("n_rows") >= 2)
    return out.select(F.col("_id").alias(id_col), F.col("n_rows").cast("bigint"),
                      F.col("n_versions").cast("bigint"), F.col("n_batches").cast("bigint"),
                      "min_batch_id", "max_batch_id")
