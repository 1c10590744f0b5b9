"""Feature engineering for the two modelling tasks.

Study (hospitalisation): age, sex code, year, area frequency and four age-band dummies,
standardised.  Triage (priority): a case-type label, flag indicators, a weighted disorder
score, factor and method counts, consultation calendar parts and a clinical sample weight.

Fitted statistics (means, deviations, medians, modes, category lists) are single aggregate
rows or bounded vocabularies; they are applied as literals, so scoring never re-shuffles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casewise import presets as P
from casewise.functions.dates import parse_dayfirst
from casewise.functions.text import flag_yes, ident, lit_sql, strip_ws_sql
from casewise.operators.explore import age_band
from casewise.session import shared_root

STUDY_BANDS = ("joven_18_25", "adulto_26_35", "adulto_36_50", "mayor_51")
#: The Silver columns that the study features are made of.
STUDY_INPUTS = ("id", "comuna", "edad", "sexo", "year", "pac_hos")


def study_raw_features(silver: DataFrame) -> DataFrame:
    """Unscaled study features per Silver row; rows missing a feature are dropped.

    freq_comuna is the share of all input rows with the same exact area text, computed from a
    per-area count table (one row per area) joined back on the area.
    """
    counts = silver.groupBy("comuna").agg(F.count(F.lit(1)).alias("_n"))
    counts = counts.withColumn("freq_comuna", F.col("_n") / F.sum("_n").over(Window.partitionBy()))
    band = age_band(F.col("edad"))
    out = silver.join(counts.select("comuna", "freq_comuna"), "comuna", "left").select(
        "id",
        (F.col("pac_hos") == 1).cast("int").alias("target"),
        F.col("edad").cast("double").alias("edad"),
        F.when(F.col("sexo") == "M", 1.0).when(F.col("sexo") == "F", 0.0).alias("sexo_enc"),
        F.col("year").cast("double").alias("year"),
        F.col("freq_comuna").cast("double").alias("freq_comuna"),
        *[F.coalesce((band == b).cast("double"), F.lit(0.0)).alias(f"grupo_etario_{b}")
          for b in STUDY_BANDS],
    )
    return out.dropna(subset=["edad", "sexo_enc", "year", "freq_comuna"])


def standardize(df: DataFrame, cols: Sequence[str], fit_on: DataFrame | None = None) -> DataFrame:
    """(x - mean) / population deviation, dividing by 1 when the deviation is 0."""
    src = fit_on if fit_on is not None else df
    aggs = []
    for c in cols:
        aggs += [F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}")]
    stats = src.agg(*aggs).first()
    exprs = {}
    for c in cols:
        m, s = stats[f"m_{c}"], stats[f"s_{c}"]
        s = 1.0 if not s else s
        exprs[c] = (F.col(c) - F.lit(m if m is not None else 0.0)) / F.lit(s)
    return df.withColumns(exprs)


def minmax_scale(df: DataFrame, cols: Sequence[str], fit_on: DataFrame | None = None) -> DataFrame:
    """(x - min) / (max - min), 0 when max equals min."""
    src = fit_on if fit_on is not None else df
    aggs = []
    for c in cols:
        aggs += [F.min(c).alias(f"lo_{c}"), F.max(c).alias(f"hi_{c}")]
    stats = src.agg(*aggs).first()
    exprs = {}
    for c in cols:
        lo, hi = stats[f"lo_{c}"], stats[f"hi_{c}"]
        if lo is None or hi is None or hi == lo:
            exprs[c] = F.when(F.col(c).isNotNull(), F.lit(0.0))
        else:
            exprs[c] = (F.col(c) - F.lit(lo)) / F.lit(hi - lo)
    return df.withColumns(exprs)


def study_features(silver: DataFrame) -> DataFrame:
    """The standardised eight-feature hospitalisation matrix with id and target.

    The unscaled rows are materialised once in the checkpoint folder, so the statistics pass
    and the scaling pass read them instead of recomputing Silver twice.
    """
    shared_root(silver.sparkSession)
    raw = study_raw_features(silver).checkpoint(eager=True)
    return standardize(raw, P.STUDY_FEATURES)


def _yes(c: str) -> str:
    return f"coalesce(CAST({strip_ws_sql(ident(c))} = '1' AS INT), 0)"


def triage_features(cases: DataFrame, also: Sequence[Column] = ()) -> DataFrame:
    """Priority features per case whose type reads as 3, 4 or 5 (label 1 for 3 or 5).

    ``also`` adds columns computed from the case columns, which are stripped of white space."""
    stripped = cases.select(*[F.expr(strip_ws_sql(ident(c))).alias(c)
                              for c in P.CASE_COLUMNS])
    tip = F.expr("CASE WHEN tip_cas RLIKE '^[+-]?([0-9]+(\\\\.[0-9]*)?|\\\\.[0-9]+)$' "
                 "THEN try_cast(tip_cas AS DOUBLE) END")
    kept = stripped.withColumn("_tip", tip).filter(F.col("_tip").isin(3.0, 4.0, 5.0))
    score = " + ".join(f"{w} * {_yes(c)}" for c, w in P.DISORDER_WEIGHTS)
    factors = " + ".join(_yes(c) for c in P.FACTOR_FLAGS)
    methods = " + ".join(_yes(c) for c in P.METHOD_FLAGS)
    combo = " AND ".join(f"{_yes(c)} = 1" for c in P.COMBO_FLAGS)
    fec_con = parse_dayfirst("fec_con")
    ini_sin = parse_dayfirst("ini_sin")
    year = F.expr("CASE WHEN year RLIKE '^[+-]?([0-9]+(\\\\.[0-9]*)?|\\\\.[0-9]+)$' "
                  "THEN try_cast(year AS DOUBLE) END")
    out = kept.select(
        "id",
        F.col("_tip").isin(3.0, 5.0).cast("int").alias("Y"),
        "sexo", "comuna",
        F.when(year == F.floor(year), year.try_cast("int")).alias("year"),
        *[F.expr(_yes(c)).alias(f"{c}_bin") for c in P.TRIAGE_BIN_FLAGS],
        F.expr(score).cast("int").alias("puntaje_trastornos"),
        F.expr(factors).cast("int").alias("suma_factores_psicosociales"),
        F.expr(methods).cast("int").alias("metodos_utilizados"),
        F.month(fec_con).alias("mes_consulta"),
        F.weekday(fec_con).alias("dia_semana_consulta"),
        F.datediff(fec_con, ini_sin).alias("dias_desde_inicio"),
        F.expr(f"{_yes('esquizofre')}").alias("_esq"),
        F.expr(combo).cast("int").alias("_combo"),
        *also,
    )
    peso = 1 + 0.25 * F.col("puntaje_trastornos") + F.col("_esq") + F.col("_combo")
    out = out.withColumn("peso", F.least(F.greatest(peso.cast("double"), F.lit(1.0)),
                                         F.lit(8.0)))
    return out.drop("_esq", "_combo")


def weight_copies(weight_col: str = "peso", lo: float = 1.0, hi: float = 8.0) -> Column:
    """How often a row of that weight counts: round-half-even(clip(weight))."""
    return F.bround(F.least(F.greatest(F.col(weight_col), F.lit(lo)), F.lit(hi)), 0).cast("int")


def replicate_by_weight(df: DataFrame, weight_col: str = "peso", lo: float = 1.0,
                        hi: float = 8.0) -> DataFrame:
    """Repeat each row as often as it counts, numbering copies from 1."""
    return df.withColumn("copy", F.explode(F.sequence(F.lit(1),
                                                      weight_copies(weight_col, lo, hi))))


__all__ = ["flag_yes", "lit_sql", "minmax_scale", "replicate_by_weight", "standardize",
           "study_features", "study_raw_features", "triage_features", "weight_copies", "Column"]
