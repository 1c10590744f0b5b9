"""Modelling jobs: hospitalisation classifiers, clustering and projection on the study
features, and the saved priority model applied with the decision rules."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewise import presets as P
from casewise.operators import (decide, evaluate, features, models, neighbours, sampling,
                                silhouette)
from casewise.plans.common import case_reports, cut_lineage, layer_path
from casewise.functions.numeric import round_half_even
from casewise.plans.study import study_silver
from casewise.sources.saved_models import SavedModel, load_model, save_model
from casewise.sources.sinks import write_csv_report, write_parquet, write_run_metadata

FEATURES = list(P.STUDY_FEATURES)


def _study_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.study_features(study_silver(spark, tables_dir, *features.STUDY_INPUTS))


def _split_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    split = sampling.stratified_split(_study_matrix(spark, tables_dir), "target", 0.2, 42)
    return models.assemble(split, FEATURES).cache()


def logistic_hospitalisation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """L2 logistic regression (C = 1) of hospitalisation on all study rows: coefficients."""
    data = models.assemble(_study_matrix(spark, tables_dir), FEATURES).cache()
    n = data.count()
    fitted = models.logistic("target", 1.0, float(max(n, 1))).fit(data)
    coefs = [float(x) for x in fitted.coefficients.toArray()]
    rows = list(zip(FEATURES, coefs)) + [("intercept", float(fitted.intercept))]
    data.unpersist()
    return spark.createDataFrame(rows, "term string, coefficient double")


def _fit_and_score(spark: SparkSession, tables_dir: str, estimator) -> DataFrame:
    data = _split_matrix(spark, tables_dir)
    fitted = estimator.fit(data.filter(F.col("split") == "train"))
    scored = models.class1_probability(fitted.transform(data))
    return scored.select("id", "target", "split", "prob_1", "predicted"), fitted


def tree_hospitalisation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gini tree (depth 6, leaves of 5+ rows) fitted on the training split; all rows scored."""
    return _fit_and_score(spark, tables_dir, models.tree("target", 6, 5))[0]


def forest_hospitalisation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """100-tree forest (depth 8, square-root feature sampling) on the training split."""
    return _fit_and_score(spark, tables_dir, models.forest("target", 100, 8))[0]


def forest_feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The forest's impurity importances per study feature, ranked."""
    _, fitted = _fit_and_score(spark, tables_dir, models.forest("target", 100, 8))
    imp = [float(x) for x in fitted.featureImportances.toArray()]
    order = sorted(range(len(FEATURES)), key=lambda i: (-imp[i], FEATURES[i]))
    rank = {i: r + 1 for r, i in enumerate(order)}
    rows = [(FEATURES[i], imp[i], rank[i]) for i in range(len(FEATURES))]
    return spark.createDataFrame(rows, "feature string, importance double, rank int")


def kmeans_study(spark: SparkSession, tables_dir: str) -> DataFrame:
    """k-means (k = 2, ten restarts) over the scaled study features; every row labelled."""
    data = models.assemble(_study_matrix(spark, tables_dir), FEATURES).cache()
    labelled, _, _ = models.kmeans_labels(data, 2, FEATURES)
    return labelled.select("id", "target", "cluster")


def cluster_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster sizes and unscaled means of age, sex code, year, area frequency and target."""
    raw = cut_lineage(features.study_raw_features(
        study_silver(spark, tables_dir, *features.STUDY_INPUTS)))
    kept = raw.withColumns({f"raw_{c}": F.col(c) for c in ("edad", "sexo_enc", "year",
                                                           "freq_comuna", "target")})
    data = models.assemble(features.standardize(kept, P.STUDY_FEATURES), FEATURES).cache()
    labelled, _, _ = models.kmeans_labels(data, 2, FEATURES)
    return labelled.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("n"),
        *[round_half_even(F.avg(f"raw_{c}"), 3).alias(c)
          for c in ("edad", "sexo_enc", "year", "freq_comuna", "target")])


def pca_study(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores on the first two principal components of the scaled study features."""
    data = _study_matrix(spark, tables_dir).cache()
    return models.pca_scores(data, FEATURES, 2).select("id", "target", "pc1", "pc2", "evr1",
                                                       "evr2")


def triage_preprocess_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The triage feature matrix: imputed, standardised and one-hot encoded features."""
    feats = features.triage_features(case_reports(spark, tables_dir)).cache()
    model = models.fit_triage_preprocessor(feats)
    return model.transform(feats).select(
        "id", "Y", "peso", vector_to_array(F.col("features")).alias("features"))


def fit_scaler(raw: DataFrame) -> PipelineModel:
    """Scales the study features as ``features.standardize`` does and assembles them."""
    stats = raw.agg(*[x for c in FEATURES for x in (F.avg(c).alias(f"m_{c}"),
                                                    F.stddev_pop(c).alias(f"s_{c}"))]).first()
    scale = ", ".join(
        f"(`{c}` - {float(stats[f'm_{c}'] or 0.0)!r}) / {float(stats[f's_{c}'] or 1.0)!r} "
        f"AS `_s_{c}`" for c in FEATURES)
    return PipelineModel([
        SQLTransformer(statement=f"SELECT *, {scale} FROM __THIS__"),
        VectorAssembler(inputCols=[f"_s_{c}" for c in FEATURES], outputCol="features")])


def saved_model_rescore(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the study logistic model with its scaling, save it, load it in a new session and
    score every row with the loaded copy."""
    raw = cut_lineage(features.study_raw_features(
        study_silver(spark, tables_dir, *features.STUDY_INPUTS)))
    scaler = fit_scaler(raw)
    classifier = models.logistic("target", 1.0, float(max(raw.count(), 1))).fit(
        scaler.transform(raw))
    model_path = layer_path(spark, tables_dir, "models", "study_logistic")
    rows_path = layer_path(spark, tables_dir, "models", "study_rows")
    save_model(spark, SavedModel({"modelo": "LogisticRegression"},
                                 {"scaler": scaler, "classifier": PipelineModel([classifier])}),
               model_path)
    write_parquet(raw, rows_path)
    fresh = spark.newSession()
    scored = score_study(load_model(fresh, model_path), fresh.read.parquet(rows_path))
    return scored.select("id", "target", "prob_1")


def score_study(model: SavedModel, raw: DataFrame) -> DataFrame:
    """``raw`` (unscaled study features) with the saved model's ``prob_1``, ``predicted`` and,
    if it has a clustering, ``cluster``."""
    scaled = model.pipelines["scaler"].transform(raw)
    kept = list(raw.columns)
    if "clustering" in model.pipelines:
        number = F.create_map(*[F.lit(x) for pair in enumerate(model.facts["cluster_numbers"])
                                for x in pair])
        scaled = model.pipelines["clustering"].transform(scaled).withColumn(
            "cluster", F.element_at(number, F.col("_raw_cluster")).cast("int"))
        kept.append("cluster")
    if model.known is not None:
        scored = neighbours.classify(model.known, scaled, vector_to_array("features"),
                                     model.facts["neighbours"])
    else:
        scored = models.class1_probability(model.pipelines["classifier"].transform(scaled))
    return scored.select(*kept, "prob_1", "predicted")


def score_cases_with_saved_model(spark: SparkSession, tables_dir: str,
                                 base: float = P.DEFAULT_BASE_THRESHOLD) -> DataFrame:
    """Score every triage case with a saved, weighted priority model, then apply the
    severity adjustment and override rules with the row's own flags."""
    feats = features.triage_features(case_reports(spark, tables_dir)).cache()
    pre = models.fit_triage_preprocessor(feats)
    total_weight = feats.agg(F.sum("peso")).first()[0] or 1.0
    from pyspark.ml import Pipeline

    lr = models.logistic("Y", 1.0, float(total_weight), 3000, weight_col="peso")
    fitted = Pipeline(stages=[*pre.stages, lr]).fit(feats)
    path = layer_path(spark, tables_dir, "models", "triage_priority")
    fitted.write().overwrite().save(path)
    loaded = PipelineModel.load(path)
    scored = models.class1_probability(loaded.transform(feats))
    scored = scored.withColumns({
        "score": F.col("puntaje_trastornos").cast("int"),
        "combo": (F.col("tran_depre_bin") == 1) & (F.col("idea_suici_bin") == 1)
        & (F.col("plan_suici_bin") == 1),
        "base": F.lit(float(base)),
    })
    decided = decide.apply_rules(scored)
    out = decided.select("id", "Y", "prob_1", "score", "combo", "base", "threshold",
                         "adjusted", "raw", "model_positive", "rule", "final", "reason")
    return write_parquet(out, layer_path(spark, tables_dir, "scored_cases"))


def _scaled_with_raw_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = cut_lineage(features.study_raw_features(
        study_silver(spark, tables_dir, *features.STUDY_INPUTS)))
    kept = raw.withColumn("_year_raw", F.col("year"))
    return features.standardize(kept, P.STUDY_FEATURES)


def latest_year(rows: DataFrame, year_col: str, least_share: float = 0.01) -> float | None:
    """The greatest year that at least ``least_share`` of the rows carry, so that a few mistyped
    years don't count; the greatest of all if none does."""
    years = {r[0]: r[1] for r in rows.filter(F.col(year_col).isNotNull()).groupBy(year_col)
             .count().collect()}
    usual = [y for y, n in years.items() if n >= least_share * sum(years.values())]
    return max(usual or years, default=None)


def knn_hospitalisation(spark: SparkSession, tables_dir: str, k: int = 7) -> DataFrame:
    """The latest year's cases classified by their k nearest cases of earlier years."""
    data = cut_lineage(_scaled_with_raw_year(spark, tables_dir))
    latest = latest_year(data, "_year_raw")
    test = data.filter(F.col("_year_raw") == F.lit(latest))
    train = data.filter(F.col("_year_raw") < F.lit(latest))
    scored = neighbours.knn_vote(train, test, FEATURES, "target", k)
    return scored.select("id", "target", "prob_1", "predicted")


def _labelled_clusters(spark: SparkSession, tables_dir: str, k: int):
    data = models.assemble(_study_matrix(spark, tables_dir), FEATURES).cache()
    return models.kmeans_labels(data, k, FEATURES)


def silhouette_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact Euclidean silhouette of the k = 2 clustering over all rows."""
    labelled, _, _ = _labelled_clusters(spark, tables_dir, 2)
    return silhouette.silhouette(labelled, FEATURES, "cluster")


def choose_cluster_count(spark: SparkSession, tables_dir: str, ks=range(2, 9)) -> DataFrame:
    """Inertia and silhouette for each k; the first k with the best silhouette is chosen."""
    points = models.weighted_points(_study_matrix(spark, tables_dir), FEATURES)
    labelled, costs = points, []
    for k in ks:
        model, cost = models.kmeans_best(points, k, weight_col="_rows")
        labelled = models.with_cluster(model, labelled, f"_cluster_{k}")
        costs.append(float(cost))
    labelled = cut_lineage(labelled.drop("features"))
    scores = silhouette.silhouettes(labelled, FEATURES, [f"_cluster_{k}" for k in ks], "_rows")
    rows = list(zip(ks, costs, scores))
    best = max(r[2] for r in rows if r[2] is not None)
    chosen = next(r[0] for r in rows if r[2] == best)
    out = [(k, c, s, k == chosen) for k, c, s in rows]
    points.unpersist()
    return spark.createDataFrame(out, "k int, inertia double, silhouette double, chosen boolean")


#: Clusters of the study's k-means.
CLUSTERS = 2
STUDY_MODELS = ("LogisticRegression", "DecisionTree", "RandomForest", "KNN")


def _estimator(name: str, train: DataFrame):
    if name == "LogisticRegression":
        return models.logistic("target", 1.0, float(max(train.count(), 1)))
    return models.tree("target", 6, 5) if name == "DecisionTree" else models.forest(
        "target", 100, 8)


def _fit_predict(name: str, train: DataFrame, test: DataFrame) -> DataFrame:
    """Fit one study model on ``train`` and score ``test`` (prob_1, predicted)."""
    if name == "KNN":
        return neighbours.knn_vote(train, test, FEATURES, "target", 7)
    return models.class1_probability(_estimator(name, train).fit(train).transform(test))


def cross_validated_f1(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class-1 F1 per model and fold over five stratified folds, with the mean per model."""
    folds = sampling.stratified_folds(_study_matrix(spark, tables_dir), "target", 5, 42)
    data = models.assemble(folds, FEATURES).cache()
    rows = []
    for name in STUDY_MODELS:
        scores = []
        for fold in range(5):
            scored = _fit_predict(name, data.filter(F.col("fold") != fold),
                                  data.filter(F.col("fold") == fold))
            f1 = evaluate.f1_positive(scored.withColumn("_g", F.lit(0)), ["_g"], "target",
                                      "predicted").first()["f1"]
            scores.append(float(f1))
            rows.append((name, fold, float(f1)))
        rows.append((name, None, sum(scores) / len(scores)))
    data.unpersist()
    return spark.createDataFrame(rows, "modelo string, fold int, f1 double")


def study_hospitalisation_experiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four hospitalisation classifiers: fitted on the 80% split, scored on the 20% test
    split, cross-validated over five folds.

    The comparison and the run's metadata are written, and the best model is saved with the
    scaler and the clustering, so that ``score_study`` can apply them to new rows.  Returns one
    row per model."""
    raw = cut_lineage(features.study_raw_features(
        study_silver(spark, tables_dir, *features.STUDY_INPUTS)))
    matrix = cut_lineage(features.standardize(raw, P.STUDY_FEATURES))
    split = models.assemble(sampling.stratified_split(matrix, "target", 0.2, 42),
                            FEATURES).cache()
    train = split.filter(F.col("split") == "train")
    test = split.filter(F.col("split") == "test")
    n_train, n_test = train.count(), test.count()
    cv = {r["modelo"]: r["f1"] for r in cross_validated_f1(spark, tables_dir)
          .filter(F.col("fold").isNull()).collect()}
    rows = []
    for name in STUDY_MODELS:
        scored = _fit_predict(name, train, test).withColumn("modelo", F.lit(name)) \
            .withColumn("y", F.col("target"))
        m = evaluate.binary_metrics(evaluate.with_prediction(scored)).first()
        auc = evaluate.roc_auc(scored).first()["auc"]
        rows.append([name, m["accuracy"], m["precision"], m["recall"], m["f1"],
                     auc if auc is not None else 0.0, cv[name]])
    rounded = [[r[0], *[round(float(x), 4) for x in r[1:]]] for r in rows]
    best_f1 = max(r[4] for r in rounded)
    best = next(r[0] for r in rounded if r[4] == best_f1)
    out = spark.createDataFrame(
        [(*r, r[0] == best, n_train, n_test) for r in rounded],
        "modelo string, accuracy double, precision double, recall double, f1 double, "
        "roc_auc double, cv_f1 double, best boolean, n_train bigint, n_test bigint")
    labelled, _, clustering = models.kmeans_labels(models.assemble(matrix, FEATURES),
                                                   CLUSTERS, FEATURES)
    score = silhouette.silhouette(labelled, FEATURES, "cluster").first()["silhouette"]
    best_row = next(r for r in rounded if r[0] == best)
    facts = {"best_model": best, "f1_best": best_row[4], "roc_auc_best": best_row[5],
             "k": CLUSTERS, "silhouette": score, "n_train": n_train, "n_test": n_test,
             "features": FEATURES}
    write_csv_report(out, layer_path(spark, tables_dir, "experiment", "comparison"))
    write_run_metadata(spark, facts, layer_path(spark, tables_dir, "experiment", "metadata"))
    numbers = models.relabel_by_centre(clustering)
    saved = SavedModel(facts | {"neighbours": 7, "cluster_numbers": [
        numbers[raw_number] for raw_number in range(CLUSTERS)]},
        {"scaler": fit_scaler(raw), "clustering": PipelineModel([clustering])})
    if best == "KNN":
        saved.known = neighbours.counted(train.withColumn("_vector", vector_to_array("features")),
                                         "_vector", "target")
    else:
        saved.pipelines["classifier"] = PipelineModel([_estimator(best, train).fit(train)])
    save_model(spark, saved, layer_path(spark, tables_dir, "experiment", "model"))
    split.unpersist()
    return out


def univariate_feature_selection(spark: SparkSession, tables_dir: str,
                                 fpr: float = 0.05) -> DataFrame:
    """Rank the eight study features by a one-way ANOVA F-test against hospitalisation.

    Each feature gets its F value, p-value and rank; ``selected`` marks features whose
    p-value is below ``fpr`` (MLlib's univariate selector in false-positive-rate mode).
    """
    data = models.assemble(_study_matrix(spark, tables_dir), FEATURES)
    # MLlib's ANOVA test has no Python wrapper; its JVM class is called directly.
    anova = spark.sparkContext._jvm.org.apache.spark.ml.stat.ANOVATest
    result = DataFrame(anova.test(data._jdf, "features", "target", True), spark).collect()
    rows = [(FEATURES[r["featureIndex"]], float(r["fValue"]), float(r["pValue"]))
            for r in result]
    order = sorted(rows, key=lambda r: (r[2], -r[1], r[0]))
    rank = {name: i + 1 for i, (name, _, _) in enumerate(order)}
    out = [(name, f, p, rank[name], p < fpr) for name, f, p in rows]
    return spark.createDataFrame(
        out, "feature string, f_value double, p_value double, rank int, selected boolean")
