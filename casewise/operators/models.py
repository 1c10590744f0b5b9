"""Model fitting with Spark MLlib: logistic regression, trees, forests, k-means, PCA and the
triage preprocessing pipeline.

MLlib defaults differ from the textbook objectives these models are specified by, so each
fit sets them explicitly: the L2 penalty is scaled to the unaveraged loss and features are
not re-standardised; trees get enough bins to split on every whole age; k-means restarts are
a loop over seeds keeping the lowest cost; PCA input is centred first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import (
    PCA,
    OneHotEncoder,
    SQLTransformer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casewise import presets as P
from casewise.functions.text import ident, lit_sql
from casewise.session import shared_root

MAX_BINS = 128
#: Distinct vectors that one task of an iterative fit takes.
PART_POINTS = 50_000


def assemble(df: DataFrame, cols: Sequence[str], out: str = "features") -> DataFrame:
    return VectorAssembler(inputCols=list(cols), outputCol=out, handleInvalid="error") \
        .transform(df)


def logistic(label: str = "target", c: float = 1.0, n_weight: float = 1.0,
             max_iter: int = 1000, weight_col: str | None = None) -> LogisticRegression:
    """L2 logistic regression minimising 0.5 |w|^2 + C * sum of log-losses.

    MLlib averages the loss over the (weighted) rows, so the penalty is 1 / (C * total
    weight); features are used as given.
    """
    lr = LogisticRegression(featuresCol="features", labelCol=label,
                            regParam=1.0 / (c * n_weight), elasticNetParam=0.0,
                            standardization=False, maxIter=max_iter, tol=1e-12,
                            fitIntercept=True)
    if weight_col:
        lr.setWeightCol(weight_col)
    return lr


def tree(label: str = "target", depth: int = 6, min_leaf: int = 5, seed: int = 42,
         weight_col: str | None = None) -> DecisionTreeClassifier:
    t = DecisionTreeClassifier(featuresCol="features", labelCol=label, maxDepth=depth,
                               minInstancesPerNode=min_leaf, impurity="gini",
                               maxBins=MAX_BINS, seed=seed)
    if weight_col:
        t.setWeightCol(weight_col)
    return t


def forest(label: str = "target", trees: int = 100, depth: int = 8, min_leaf: int = 1,
           seed: int = 42, weight_col: str | None = None) -> RandomForestClassifier:
    f = RandomForestClassifier(featuresCol="features", labelCol=label, numTrees=trees,
                               maxDepth=depth, minInstancesPerNode=min_leaf,
                               featureSubsetStrategy="sqrt", impurity="gini",
                               maxBins=MAX_BINS, seed=seed, bootstrap=True)
    if weight_col:
        f.setWeightCol(weight_col)
    return f


def class1_probability(scored: DataFrame, prob_col: str = "probability") -> DataFrame:
    """Add prob_1 (class-1 probability) and predicted = prob_1 > 0.5."""
    p1 = vector_to_array(F.col(prob_col))[1]
    return scored.withColumn("prob_1", p1).withColumn(
        "predicted", (F.col("prob_1") > 0.5).cast("int"))


def weighted_points(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """The distinct vectors of ``df``, materialised, each with its number of rows as ``_rows``.

    Coded features have few distinct vectors, and an iterative fit needs only these.  They are
    held in few partitions, as every iteration starts a task for each, and in order, so that
    fits with the same seed start alike."""
    shared_root(df.sparkSession)
    points = df.groupBy(*cols).agg(F.count(F.lit(1)).cast("double").alias("_rows")).orderBy(
        *cols).checkpoint()
    return assemble(points.coalesce(-(-points.count() // PART_POINTS) or 1), cols).cache()


def kmeans_best(df: DataFrame, k: int, restarts: int = 10, max_iter: int = 300,
                features_col: str = "features", weight_col: str | None = None):
    """Fit k-means ``restarts`` times (seeds 0..restarts-1) and keep the lowest inertia.

    The input should be cached by the caller; every restart scans it.
    """
    best = None
    for seed in range(restarts):
        means = KMeans(k=k, seed=seed, maxIter=max_iter, tol=0.0, featuresCol=features_col,
                       predictionCol="_raw_cluster")
        model = (means.setWeightCol(weight_col) if weight_col else means).fit(df)
        cost = model.summary.trainingCost
        if best is None or cost < best[1]:
            best = (model, cost)
    return best


def relabel_by_centre(model) -> dict[int, int]:
    """Map raw cluster ids to ids ordered by their centres (lexicographic)."""
    centres = [(tuple(float(x) for x in c), i) for i, c in enumerate(model.clusterCenters())]
    return {raw: new for new, (_, raw) in enumerate(sorted(centres))}


def with_cluster(model, df: DataFrame, name: str = "cluster") -> DataFrame:
    """``df`` with its clusters, numbered by sorted centre."""
    pairs = [F.lit(x) for pair in relabel_by_centre(model).items() for x in pair]
    return model.transform(df).withColumn(name, F.element_at(
        F.create_map(*pairs), F.col("_raw_cluster")).cast("int")).drop("_raw_cluster")


def kmeans_labels(df: DataFrame, k: int, cols: Sequence[str], restarts: int = 10):
    """Rows labelled with ``cluster`` (numbered by sorted centre), the best inertia and the
    model.  ``df`` has ``cols`` assembled as ``features``."""
    points = weighted_points(df, cols)
    model, cost = kmeans_best(points, k, restarts, weight_col="_rows")
    points.unpersist()
    return with_cluster(model, df), cost, model


def pca_scores(df: DataFrame, cols: Sequence[str], k: int = 2) -> DataFrame:
    """Centre ``cols``, project on the top ``k`` principal components (largest loading
    positive) and add the explained-variance ratios."""
    means = df.agg(*[F.avg(c).alias(c) for c in cols]).first()
    centred = df.withColumns({f"_c_{c}": F.col(c) - F.lit(means[c]) for c in cols})
    vec = assemble(centred, [f"_c_{c}" for c in cols], "_centred")
    model = PCA(k=k, inputCol="_centred", outputCol="_pcs").fit(vec)
    comps = model.pc.toArray()
    signs = []
    for j in range(k):
        col = comps[:, j]
        idx = max(range(len(col)), key=lambda i: abs(col[i]))
        signs.append(1.0 if col[idx] >= 0 else -1.0)
    evr = [float(x) for x in model.explainedVariance.toArray()]
    scored = model.transform(vec)
    arr = vector_to_array(F.col("_pcs"))
    return scored.select(*df.columns,
                         *[(arr[j] * F.lit(signs[j])).alias(f"pc{j + 1}") for j in range(k)],
                         *[F.lit(evr[j]).alias(f"evr{j + 1}") for j in range(k)])


def fit_triage_preprocessor(train: DataFrame, numeric: Sequence[str] = P.TRIAGE_NUMERIC,
                            categorical: Sequence[str] = P.TRIAGE_CATEGORICAL) -> PipelineModel:
    """Median-impute and standardise the numeric features, mode-impute and one-hot encode the
    categorical ones (all categories, in text order), then assemble ``features``.

    Statistics come from two aggregate rows over ``train`` and are baked into a
    ``SQLTransformer`` statement, so the fitted pipeline saves and loads as one model.
    """
    medians = train.agg(*[F.median(c).alias(c) for c in numeric]).first()
    filled = {c: F.coalesce(F.col(c).cast("double"), F.lit(medians[c])) for c in numeric}
    moments = train.agg(*[x for c in numeric for x in (
        F.avg(filled[c]).alias(f"m_{c}"), F.stddev_pop(filled[c]).alias(f"s_{c}"))]).first()
    modes = train.agg(*[F.mode(c, deterministic=True).alias(c) for c in categorical]).first()
    parts = []
    for c in numeric:
        med = medians[c] if medians[c] is not None else 0.0
        mean = moments[f"m_{c}"] if moments[f"m_{c}"] is not None else 0.0
        std = moments[f"s_{c}"] or 1.0
        parts.append(f"(coalesce(CAST({ident(c)} AS DOUBLE), {float(med)!r}) - {float(mean)!r})"
                     f" / {float(std)!r} AS {ident('_n_' + c)}")
    for c in categorical:
        mode = modes[c]
        fill = lit_sql(mode) if mode is not None else "NULL"
        # A fixed prefix keeps empty text indexable and the alphabetical order unchanged.
        parts.append(f"concat('v:', coalesce({ident(c)}, {fill})) AS {ident('_k_' + c)}")
    sql = SQLTransformer(statement="SELECT *, " + ", ".join(parts) + " FROM __THIS__")
    indexer = StringIndexer(inputCols=[f"_k_{c}" for c in categorical],
                            outputCols=[f"_i_{c}" for c in categorical],
                            stringOrderType="alphabetAsc", handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=[f"_i_{c}" for c in categorical],
                            outputCols=[f"_o_{c}" for c in categorical], dropLast=True)
    assembler = VectorAssembler(inputCols=[f"_n_{c}" for c in numeric]
                                + [f"_o_{c}" for c in categorical], outputCol="features")
    return Pipeline(stages=[sql, indexer, encoder, assembler]).fit(train)


def drop_helpers(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in df.columns if c.startswith(("_n_", "_k_", "_i_", "_o_"))])
