"""Cleaning operators and the two Silver rule sets (lake and study).

Each operator is a narrow projection or filter, except the whole-row de-duplication, which is
one hash aggregation: Spark combines copies map-side before the shuffle, so a group of copies
holding a large share of the rows does not land whole on one task.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casewise import presets as P
from casewise.functions.text import (
    NUMBER_PATTERN,
    WHITESPACE,
    ident,
    in_list_sql,
    is_marker,
    lit_sql,
    parse_double,
    parse_double_sql,
    strip_ws,
    strip_ws_sql,
    whole_number,
    whole_number_sql,
)


def normalize_name(name: str, lower: bool = True) -> str:
    """Strip a column name, lower-case it and turn each inner space into '_'."""
    n = name.strip()
    if lower:
        n = n.lower()
    return n.replace(" ", "_")


def normalize_names(df: DataFrame, lower: bool = True) -> DataFrame:
    """Rename every column by :func:`normalize_name`; two columns mapping to one name fail."""
    names = [normalize_name(c, lower) for c in df.columns]
    if len(set(names)) != len(names):
        raise ValueError(f"normalised column names collide: {names}")
    return df.toDF(*names)


def normalize_text(df: DataFrame, cols: Iterable[str], upper: bool = False) -> DataFrame:
    """Trim the given text columns, optionally upper-casing them."""
    exprs = {}
    for c in cols:
        x = F.trim(F.col(c))
        exprs[c] = F.upper(x) if upper else x
    return df.withColumns(exprs)


def nullify_markers(df: DataFrame, markers: Sequence[str], cols: Iterable[str] | None = None,
                    *, trim: bool = False, case: str = "lower",
                    strip: str = "spaces") -> DataFrame:
    """Null every value matching a no-data marker; with ``trim`` survivors are trimmed too."""
    targets = list(cols) if cols is not None else [
        f.name for f in df.schema.fields if f.dataType.typeName() == "string"]
    exprs = {}
    for c in targets:
        x = F.trim(F.col(c)) if trim else F.col(c)
        exprs[c] = F.when(is_marker(F.col(c), markers, case=case, strip=strip),
                          F.lit(None)).otherwise(x)
    return df.withColumns(exprs)


def clean_numeric(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Decimal comma to point, read as double; unparsable or negative values become null."""
    exprs = {}
    for c in cols:
        if c in df.columns:
            d = parse_double_sql(f"translate({ident(c)}, ',', '.')")
            exprs[c] = F.expr(f"CASE WHEN ({d}) >= 0 THEN {d} END")
    return df.withColumns(exprs)


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Lenient casts: 'int', 'bigint', 'double', 'whole' or 'date' (yyyy-MM-dd); failures null."""
    exprs = {}
    for c, t in types.items():
        x = strip_ws(c)
        if t in ("int", "bigint"):
            exprs[c] = F.when(x.rlike(r"^[+-]?[0-9]+$"), x.try_cast(t))
        elif t == "double":
            exprs[c] = F.when(x.rlike(NUMBER_PATTERN), x.try_cast("double"))
        elif t == "whole":
            exprs[c] = whole_number(x)
        elif t == "date":
            exprs[c] = F.when(x.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
                              F.try_to_date(x, "yyyy-MM-dd"))
        else:
            raise ValueError(f"unknown type {t!r}")
    return df.withColumns(exprs)


def restrict_domain(df: DataFrame, col: str, allowed: Sequence[str]) -> DataFrame:
    """Strip and upper-case ``col``; null anything outside ``allowed``."""
    x = F.upper(strip_ws(col))
    return df.withColumn(col, F.when(x.isin(list(allowed)), x))


def keep_values(df: DataFrame, col: str, allowed: Sequence) -> DataFrame:
    """Keep rows whose ``col`` is in ``allowed``; nulls go."""
    return df.filter(F.col(col).isin(list(allowed)))


def drop_empty_rows(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Drop rows null in every one of ``cols`` (all columns by default)."""
    return df.dropna(how="all", subset=list(cols) if cols else None)


def drop_duplicate_rows(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Keep one copy of rows equal in ``cols`` (all columns by default); nulls compare equal."""
    return df.dropDuplicates(list(cols)) if cols else df.dropDuplicates()


def require_non_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows missing any of the present critical columns."""
    present = [c for c in cols if c in df.columns]
    return df.dropna(how="any", subset=present) if present else df


def select_existing(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Project ``cols`` in order, skipping the absent ones."""
    return df.select(*[c for c in cols if c in df.columns])


def map_values(df: DataFrame, col: str, mapping: Mapping, out: str | None = None) -> DataFrame:
    """Recode ``col`` through ``mapping``; unmapped values become null."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return df.withColumn(out or col, F.try_element_at(F.create_map(*pairs), F.col(col)))


# --------------------------------------------------------------------------- Silver rules
#
# Row filters are written over the raw values and applied before the cleaning projection.
# Text columns are cleaned as one array by one short expression: written out for each of 48
# columns, the code of a row grows beyond what the JVM compiles and runs many times slower.

#: The array that holds the cleaned text columns until each is a column again.
CELLS = "_cells"


def _unmarked_sql(x: str, nulled: str, markers: Sequence[str]) -> str:
    """What to read as a number: ``x`` itself, unless some marker looks like a number."""
    return nulled if any(re.search(NUMBER_PATTERN, m.strip(WHITESPACE).replace(",", "."))
                         for m in markers) else x


def _cells(cols: Sequence[str], cell: str) -> Column:
    """The text columns ``cols`` as one array, each value ``x`` cleaned by ``cell``."""
    return F.expr(f"transform(array({', '.join(ident(c) for c in cols)}), x -> {cell})")


def _digest(cols: Sequence[str], values: Mapping[str, str], cell: str) -> Column:
    """SHA-256 of the cleaned row; equal for rows that are equal in all of ``cols``."""
    # Adding 0 makes -0.0 and 0.0, which are equal, one text.
    typed = [F.expr(f"({x}) + 0.0D" if c in LAKE_NUMERIC else x).alias(c)
             for c, x in values.items() if c in cols]
    plain = [c for c in cols if c not in values]
    return F.unhex(F.sha2(F.to_json(F.struct(*typed, _cells(plain, cell).alias(CELLS))), 256))


def _distinct_rows(kept: DataFrame, cols: Sequence[str], values: Mapping[str, str], cell: str,
                   only: Sequence[str] | None) -> DataFrame:
    """``kept`` cleaned, one copy of rows equal in all of ``cols``.

    ``values`` has the expressions of the columns that aren't plain text; ``cell`` cleans the
    others.  With ``only``, copies are told by the SHA-256 digest of the whole row, so that just
    these columns and the digest are shuffled.
    """
    typed = {c: F.expr(x) for c, x in values.items() if c in cols}
    plain = [c for c in cols if c not in typed]
    if only is None:
        rows = kept.select(*[v.alias(c) for c, v in typed.items()],
                           _cells(plain, cell).alias(CELLS)).distinct()
        return rows.select(*[F.col(CELLS)[plain.index(c)].alias(c) if c in plain else F.col(c)
                             for c in cols])
    own = {c: typed[c] if c in typed else F.expr(cell_of(c, cell)) for c in only}
    return kept.select(*[v.alias(c) for c, v in own.items()],
                       _digest(cols, values, cell).alias("_row")).distinct().drop("_row")


def cell_of(c: str, cell: str) -> str:
    """The expression ``cell`` over column ``c``."""
    return re.sub(r"\bx\b", lambda _: ident(c), cell)


def _lake_cell_sql(markers: Sequence[str]) -> str:
    return f"CASE WHEN lower(trim(x)) NOT IN {in_list_sql(markers)} THEN trim(x) END"


def _lake_value_sql(c: str, markers: Sequence[str], numeric: Sequence[str]) -> str:
    cleaned = cell_of(c, _lake_cell_sql(markers))
    if c in numeric:
        s = strip_ws_sql(f"translate({_unmarked_sql(ident(c), cleaned, markers)}, ',', '.')")
        cleaned = (f"CASE WHEN {s} RLIKE {lit_sql(NUMBER_PATTERN)} AND try_cast({s} AS DOUBLE) >= 0"
                   f" THEN try_cast({s} AS DOUBLE) END")
    return cleaned


def _lake_present_sql(c: str, markers: Sequence[str], numeric: Sequence[str]) -> str:
    if c in numeric:
        return f"({_lake_value_sql(c, markers, numeric)}) IS NOT NULL"
    return f"({ident(c)} IS NOT NULL AND lower(trim({ident(c)})) NOT IN {in_list_sql(markers)})"


LAKE_NUMERIC = ("amount", "cantidad", "edad", "valor")


def lake_clean_values(df: DataFrame, cols: Sequence[str] = P.CASE_COLUMNS,
                      markers: Sequence[str] = P.LAKE_MARKERS,
                      numeric: Sequence[str] = LAKE_NUMERIC) -> DataFrame:
    """Row-wise part of the lake rules: trim, markers to null, numeric columns parsed.

    Other columns (such as a delivery ``batch_id``) pass through untouched.
    """
    return df.withColumns({c: F.expr(_lake_value_sql(c, markers, numeric)) for c in cols})


def lake_not_empty_sql(cols: Sequence[str] = P.CASE_COLUMNS,
                       markers: Sequence[str] = P.LAKE_MARKERS,
                       numeric: Sequence[str] = LAKE_NUMERIC) -> str:
    """Raw-value predicate: some column keeps a value after lake cleaning."""
    plain = [ident(c) for c in cols if c not in numeric]
    present = [f"({_lake_value_sql(c, markers, numeric)}) IS NOT NULL" for c in cols
               if c in numeric]
    return " OR ".join([f"exists(array({', '.join(plain)}), x -> x IS NOT NULL AND "
                        f"lower(trim(x)) NOT IN {in_list_sql(markers)})", *present])


def lake_critical_sql(cols: Sequence[str] = P.CASE_COLUMNS,
                      critical: Sequence[str] = P.LAKE_CRITICAL,
                      markers: Sequence[str] = P.LAKE_MARKERS,
                      numeric: Sequence[str] = LAKE_NUMERIC) -> str:
    """Raw-value predicate: every critical column keeps a value after lake cleaning."""
    parts = [_lake_present_sql(c, markers, numeric) for c in critical if c in cols]
    return " AND ".join(parts) if parts else "TRUE"


def lake_row_kept(cols: Sequence[str] = P.CASE_COLUMNS,
                  critical: Sequence[str] = P.LAKE_CRITICAL) -> Column:
    """Raw-value predicate: not empty after cleaning and every critical column present."""
    if any(c in cols for c in critical):  # a row with a critical value isn't empty
        return F.expr(lake_critical_sql(cols, critical))
    return F.expr(lake_not_empty_sql(cols))


def silver_lake(bronze: DataFrame, cols: Sequence[str] = P.CASE_COLUMNS,
                only: Sequence[str] | None = None) -> DataFrame:
    """Lake Silver: trim, markers to null, numeric age, no empty, repeated or incomplete rows.
    ``only`` names the columns wanted of each row.

    The row filters come before the de-duplication: both depend only on a row's own values,
    so copies pass or fail together and the result is the same, with less to shuffle.
    """
    kept = bronze.select(*cols).filter(lake_row_kept(cols))
    values = {c: _lake_value_sql(c, P.LAKE_MARKERS, LAKE_NUMERIC) for c in LAKE_NUMERIC}
    return _distinct_rows(kept, cols, values, _lake_cell_sql(P.LAKE_MARKERS), only)


def _study_cell_sql(markers: Sequence[str]) -> str:
    return f"CASE WHEN upper({strip_ws_sql('x')}) IN {in_list_sql(markers)} THEN NULL ELSE x END"


#: Columns that the study rules type or restrict.
STUDY_TYPED = ("edad", "pac_hos", "year", "sexo")


def _study_value_sql(c: str, markers: Sequence[str]) -> str:
    nulled = cell_of(c, _study_cell_sql(markers))
    number = _unmarked_sql(ident(c), nulled, markers)
    if c == "edad":
        return parse_double_sql(number)
    if c == "pac_hos":
        return f"try_cast({whole_number_sql(number)} AS INT)"
    if c == "year":
        return whole_number_sql(number)
    if c == "sexo":
        up = f"upper({strip_ws_sql(ident(c))})"
        return f"CASE WHEN {up} IN ('M', 'F') THEN {up} END"
    return nulled


def study_clean_values(df: DataFrame, cols: Sequence[str] = P.CASE_COLUMNS,
                       markers: Sequence[str] = P.STUDY_MARKERS) -> DataFrame:
    """Row-wise part of the study rules: markers to null, typed age, outcome, year and sex."""
    return df.withColumns({c: F.expr(_study_value_sql(c, markers)) for c in cols})


def study_row_kept(cols: Sequence[str] = P.CASE_COLUMNS,
                   markers: Sequence[str] = P.STUDY_MARKERS) -> Column:
    """Raw-value predicate: outcome 1 or 2 and the critical study columns present."""
    parts = [f"({_study_value_sql('pac_hos', markers)}) IN (1, 2)"]
    parts += [f"({_study_value_sql(c, markers)}) IS NOT NULL"
              for c in P.STUDY_CRITICAL if c in cols]
    return F.expr(" AND ".join(parts))


def silver_study(bronze: DataFrame, cols: Sequence[str] = P.CASE_COLUMNS,
                 only: Sequence[str] | None = None) -> DataFrame:
    """Study Silver: markers to null, typed age/year/outcome, valid sex and outcome, no repeats.
    ``only`` names the columns wanted of each row."""
    kept = bronze.select(*cols).filter(study_row_kept(cols))
    values = {c: _study_value_sql(c, P.STUDY_MARKERS) for c in STUDY_TYPED}
    return _distinct_rows(kept, cols, values, _study_cell_sql(P.STUDY_MARKERS), only)


def lake_rejects(bronze: DataFrame, cols: Sequence[str] = P.CASE_COLUMNS,
                 batch_col: str = "batch_id") -> DataFrame:
    """Every row the lake rules remove, with the first rule that removed it.

    'empty' rows are null everywhere after marker cleaning; of n rows equal after cleaning,
    n - 1 are 'duplicate' (the kept copy is one from the lowest batch); remaining rows missing a
    critical value are 'missing_critical'.  Exact raw copies are counted rather than ranked, so
    a group of many copies is one row of its window: the surplus is regenerated with ``explode``
    from the count.  Rows that are equal after cleaning are told by a digest, so that only raw
    text is shuffled.
    """
    values = {c: _lake_value_sql(c, P.LAKE_MARKERS, LAKE_NUMERIC) for c in LAKE_NUMERIC}
    not_empty = F.expr(lake_not_empty_sql(cols))
    raw = bronze.select(batch_col, *cols)
    empty = raw.filter(~not_empty).select(F.lit("empty").alias("reason"), batch_col, *cols)
    counted = raw.filter(not_empty).select(
        F.struct(batch_col, *cols).alias("raw"), F.expr(lake_critical_sql(cols)).alias("present"),
        _digest(cols, values, _lake_cell_sql(P.LAKE_MARKERS)).alias("content"),
    ).groupBy("content", "raw", "present").agg(F.count(F.lit(1)).cast("int").alias("copies"))
    ranked = counted.withColumn("kept", F.row_number().over(
        Window.partitionBy("content").orderBy("raw")) == 1)
    reasons = F.concat(
        F.array_repeat(F.lit("duplicate"), F.col("copies") - F.col("kept").cast("int")),
        F.array_repeat(F.lit("missing_critical"), (F.col("kept") & ~F.col("present")).cast("int")))
    removed = ranked.select(F.explode(reasons).alias("reason"), "raw").select("reason", "raw.*")
    return empty.unionByName(removed)
