"""Column lists and constants of the case-notification data model.

The values below are the data model's own names and the coursework constants used by the
scoring rules.  They are presets: every operator takes the lists as arguments, so another
dataset with other names can reuse the same code.
"""

from __future__ import annotations

# The 48 case columns of a Bronze notification row, in table order.
CASE_COLUMNS = (
    "id", "edad", "sexo", "comuna", "nombre_barrio", "year", "evento", "tip_cas", "pac_hos",
    "fec_not", "fec_con", "ini_sin", "cod_ase", "tipo_id",
    "prob_parej", "enfermedad_cronica", "prob_econo", "muerte_fam", "prob_legal", "prob_labor",
    "prob_consu", "hist_famil", "idea_suici", "plan_suici", "antec_tran", "tran_depre",
    "trast_personalidad", "trast_bipolaridad", "esquizofre", "abuso_alco", "maltr_fps",
    "antec_v_a", "esco_educ", "suici_fm_a",
    "ahorcamien", "arma_corto", "arma_fuego", "inmolacion", "lanz_vacio", "lanz_vehic",
    "lanz_agua", "intoxicaci",
    "intentos", "inten_prev", "gp_psiquia", "psiquiatri", "trab_socia", "observaciones",
)

# The 18 risk flags summed by the Gold risk score, in score order.
RISK_FLAGS = (
    "prob_parej", "enfermedad_cronica", "prob_econo", "muerte_fam", "prob_legal", "prob_labor",
    "prob_consu", "hist_famil", "idea_suici", "plan_suici", "antec_tran", "tran_depre",
    "trast_personalidad", "trast_bipolaridad", "esquizofre", "abuso_alco", "maltr_fps",
    "antec_v_a",
)

# The 20 psychosocial factor flags: the 18 risk flags plus schooling and family history.
FACTOR_FLAGS = RISK_FLAGS + ("esco_educ", "suici_fm_a")

# The 8 attempt-method flags, in the priority order of the "first recorded method" rule.
METHOD_FLAGS = (
    "ahorcamien", "arma_corto", "arma_fuego", "inmolacion", "lanz_vacio", "lanz_vehic",
    "lanz_agua", "intoxicaci",
)

# Columns of the lake per-case risk profile, in output order.
LAKE_PROFILE_COLUMNS = (
    "id", "edad", "sexo", "comuna", "year", "nivel_riesgo", "puntaje_riesgo", "metodo_intento",
    "intentos", "pac_hos", "inten_prev", "gp_psiquia", "psiquiatri", "trab_socia",
)

# No-data markers.  Lake: compared lower-cased after trimming spaces.
LAKE_MARKERS = ("", "null", "none", "na", "n/a", "nan", "-", "sin_dato", "no_aplica")
# Study: compared upper-cased after stripping white space.
STUDY_MARKERS = ("SD", "NA", "N/A", "NULL", "NONE", "NAN", "-", "")
# Markers counted by the column profile (upper-cased, stripped).
PROFILE_MARKERS = ("SD", "NA", "N/A", "NULL", "NONE", "-", "")

# Critical columns that must be present after cleaning.
LAKE_CRITICAL = ("id", "edad", "sexo", "year")
STUDY_CRITICAL = ("edad", "sexo", "comuna", "year")

# Risk-level bands: upper bounds (inclusive) and labels.
RISK_CUTS = (2, 5)
RISK_LABELS = ("bajo", "medio", "alto")

# Age bands: right-closed intervals on these edges, with these labels.
AGE_EDGES = (0, 17, 25, 35, 50, 120)
AGE_LABELS = ("menor_17", "joven_18_25", "adulto_26_35", "adulto_36_50", "mayor_51")

# Disorder-score weights used by training, the severity rule and the override rule.
DISORDER_WEIGHTS = (
    ("tran_depre", 3),
    ("trast_personalidad", 3),
    ("trast_bipolaridad", 4),
    ("esquizofre", 4),
    ("antec_tran", 3),
)
DISORDER_MAX = 17
# The "combo" pattern: depression, suicidal ideation and a plan all recorded.
COMBO_FLAGS = ("tran_depre", "idea_suici", "plan_suici")
# Rule override fires from this disorder score.
RULE_SCORE = 9
# Severity adjustment constants.
SEVERITY_THRESHOLD_SLOPE = 0.98
SEVERITY_PROB_SLOPE = 0.08
COMBO_PROB_BONUS = 0.04
MIN_THRESHOLD = 1e-6
# Fixed base threshold of the worked demo, and the default when none is derived.
DEMO_BASE_THRESHOLD = 0.03417937
DEFAULT_BASE_THRESHOLD = 0.5
# Accuracy goal below which a priority model is flagged.
ACCURACY_FLOOR = 0.85
# Model names of the priority models, in their listing order.
MODEL_ORDER = ("LogisticRegression", "DecisionTree", "RandomForest", "KNN")

# Triage numeric feature order.
TRIAGE_NUMERIC = (
    "year", "idea_suici_bin", "plan_suici_bin", "tran_depre_bin", "trast_personalidad_bin",
    "trast_bipolaridad_bin", "esquizofre_bin", "antec_tran_bin", "abuso_alco_bin",
    "puntaje_trastornos", "suma_factores_psicosociales", "metodos_utilizados", "mes_consulta",
    "dia_semana_consulta", "dias_desde_inicio",
)
TRIAGE_BIN_FLAGS = (
    "idea_suici", "plan_suici", "tran_depre", "trast_personalidad", "trast_bipolaridad",
    "esquizofre", "antec_tran", "abuso_alco",
)
TRIAGE_CATEGORICAL = ("sexo", "comuna")

# Study feature order.
STUDY_FEATURES = (
    "edad", "sexo_enc", "year", "freq_comuna", "grupo_etario_joven_18_25",
    "grupo_etario_adulto_26_35", "grupo_etario_adulto_36_50", "grupo_etario_mayor_51",
)

# Quality expectations: (name, kind, column, argument, mostly).
QUALITY_EXPECTATIONS = (
    ("row_count_greater_than_zero", "row_count", None, 1, None),
    ("id_not_null_100", "not_null", "id", None, 1.0),
    ("id_unique", "unique", "id", None, None),
    ("edad_not_null_99pct", "not_null", "edad", None, 0.99),
    ("edad_between_0_120_99pct", "between", "edad", (0, 120), 0.99),
    ("sexo_in_set_F_M_99pct", "in_set", "sexo", ("F", "M"), 0.99),
    ("year_not_null_100", "not_null", "year", None, 1.0),
    ("year_between_2010_2030_100", "between", "year", (2010, 2030), 1.0),
    ("evento_intento_suicidio_99pct", "equal", "evento", "INTENTO DE SUICIDIO", 0.99),
    ("tip_cas_in_set_99pct", "in_set", "tip_cas", ("1", "2", "3", "4", "5"), 0.99),
)
