"""Training and model selection for the screening classifiers.

A chain is min-max scaling, k principal components and one classifier
(logistic regression, random forest or gradient-boosted trees), fitted on an
assembled feature vector.  The saved scoring model prepends the assembler, so
it binds raw feature columns by name.

Cross-validation uses keyed folds (a hash of the recording key), so folds do
not depend on partitioning.  Scaling and components depend only on the fold,
never on the classifier's settings, so they are fitted once per fold with the
largest k any candidate needs; a candidate with a smaller k takes the leading
components, which are the same numbers PCA(k) yields since both come from one
decomposition of the same covariance matrix.  Candidate fits then run as
concurrent Spark jobs.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from multiprocessing.pool import ThreadPool

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import PCA, MinMaxScaler, VectorSlicer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxscreen.columns import LABEL, RECORDING_KEY
from voxscreen.functions.checks import all_present
from voxscreen.functions.keys import keyed_fold, keyed_side
from voxscreen.operators.features import assembler, feature_vector, first_components
from voxscreen.operators.pca import fit_pca
from voxscreen.sources.models import model_exists

SEED = 1
#: Rows that one task of a boosted fit gets, at least.  Each task sends its sums for all
#: nodes, components and bins through the shuffle at every level of every tree.
BOOSTED_TASK_ROWS = 100_000
FAMILIES = ("logistic", "forest", "boosted")


@dataclass(frozen=True)
class Candidate:
    """One setting of the search space; settings that do not apply are None."""

    candidate_id: int
    family: str
    pca_k: int
    max_iter: int | None = None
    reg_param: float | None = None
    max_depth: int | None = None
    num_trees: int | None = None


# The screening presets: logistic regression on 69 components; a forest on 50
# components over depth {3, 5} x trees {40, 50}; boosted trees on 68
# components over depth {3, 7} x rounds {40, 50}.
PRESETS = (
    Candidate(1, "logistic", 69, max_iter=20, reg_param=0.1),
    Candidate(2, "forest", 50, max_depth=3, num_trees=40),
    Candidate(3, "forest", 50, max_depth=3, num_trees=50),
    Candidate(4, "forest", 50, max_depth=5, num_trees=40),
    Candidate(5, "forest", 50, max_depth=5, num_trees=50),
    Candidate(6, "boosted", 68, max_iter=40, max_depth=3),
    Candidate(7, "boosted", 68, max_iter=50, max_depth=3),
    Candidate(8, "boosted", 68, max_iter=40, max_depth=7),
    Candidate(9, "boosted", 68, max_iter=50, max_depth=7),
)


def _opt_int(v):
    return None if v is None or v != v else int(v)


def _opt_float(v):
    return None if v is None or v != v else float(v)


def candidates_from(grid: DataFrame, family: str | None = None) -> list[Candidate]:
    """Read a tuning grid table (one row per candidate; configuration-sized)."""
    rows = grid.orderBy("candidate_id").collect()
    out = [Candidate(int(r["candidate_id"]), r["family"], int(r["pca_k"]),
                     _opt_int(r["max_iter"]), _opt_float(r["reg_param"]),
                     _opt_int(r["max_depth"]), _opt_int(r["num_trees"])) for r in rows]
    return [c for c in out if family is None or c.family == family]


def classifier(c: Candidate, features_col: str = "components", label_col: str = "label",
               seed: int = SEED):
    """The MLlib estimator for a candidate, with every default made explicit."""
    if c.family == "logistic":
        return LogisticRegression(featuresCol=features_col, labelCol=label_col,
                                  maxIter=c.max_iter or 100, regParam=c.reg_param or 0.0,
                                  elasticNetParam=0.0, standardization=True, tol=1e-6,
                                  family="binomial")
    if c.family == "forest":
        return RandomForestClassifier(featuresCol=features_col, labelCol=label_col,
                                      numTrees=c.num_trees or 20, maxDepth=c.max_depth or 5,
                                      impurity="gini", maxBins=32, bootstrap=True,
                                      featureSubsetStrategy="auto", seed=seed)
    if c.family == "boosted":
        return GBTClassifier(featuresCol=features_col, labelCol=label_col,
                             maxIter=c.max_iter or 20, maxDepth=c.max_depth or 5,
                             lossType="logistic", stepSize=0.1, maxBins=32,
                             subsamplingRate=1.0, featureSubsetStrategy="all", seed=seed)
    raise ValueError(f"unknown model family {c.family!r}")


def fit_classifier(estimator, rows: DataFrame):
    """`estimator` fitted on `rows`; boosted trees get few partitions, which
    leaves the trees as they are."""
    if isinstance(estimator, GBTClassifier):
        rows = rows.select(estimator.getLabelCol(), estimator.getFeaturesCol())
        rows = rows.coalesce(-(-rows.count() // BOOSTED_TASK_ROWS) or 1)
    return estimator.fit(rows)


def binary_label(label: str = LABEL) -> "F.Column":
    """The class as a double `label` carrying two-valued nominal metadata, so
    every classifier sees two classes even on a one-class sample."""
    meta = {"ml_attr": {"type": "nominal", "num_vals": 2, "name": "label"}}
    return F.col(label).cast("double").alias("label", metadata=meta)


def usable(df: DataFrame, features: Sequence[str], label: str = LABEL) -> DataFrame:
    """Rows with class 0 or 1 and every feature non-null and not NaN."""
    return df.where(F.col(label).isin(0, 1) & all_present(features))


def training_frame(df: DataFrame, features: Sequence[str], label: str = LABEL,
                   key: str = RECORDING_KEY, side_key: str | None = None,
                   folds: int = 3, extra: Sequence[str] = ()) -> DataFrame:
    """Narrow table for fitting: key, label, side ('train'/'test' by a hash of
    `side_key`, default the key), fold (hash of the key), the assembled
    feature vector and the `extra` columns.  Only usable rows; repeats kept.

    Carrying one vector instead of hundreds of columns keeps later plans small
    and inside whole-stage code generation.
    """
    side_col = side_key or key
    return (usable(df, features, label)
            .select(key, binary_label(label),
                    keyed_side(side_col).alias("side"),
                    keyed_fold(key, folds).alias("fold"),
                    feature_vector(features).alias("features"), *extra))


def chain(c: Candidate, input_col: str = "features", seed: int = SEED) -> Pipeline:
    """Unfitted chain: min-max scaling, PCA(k) and the candidate's classifier."""
    return Pipeline(stages=[MinMaxScaler(inputCol=input_col, outputCol="scaled"),
                            PCA(k=c.pca_k, inputCol="scaled", outputCol="components"),
                            classifier(c, "components", seed=seed)])


def fit_chain(c: Candidate, rows: DataFrame, input_col: str = "features", seed: int = SEED) -> PipelineModel:
    """Fit `chain(c)` on `rows`: scaling, then components (see
    `voxscreen.operators.pca`), then the classifier."""
    scaler = MinMaxScaler(inputCol=input_col, outputCol="scaled").fit(rows)
    scaled = scaler.transform(rows)
    pca = fit_pca(scaled, c.pca_k)
    reduced = pca.transform(scaled).select("label", "components").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        clf = fit_classifier(classifier(c, "components", seed=seed), reduced)
    finally:
        reduced.unpersist()
    return PipelineModel(stages=[scaler, pca, clf])


def scoring_model(features: Sequence[str], fitted_chain: PipelineModel,
                  extra_stages: Sequence = ()) -> PipelineModel:
    """A fitted chain behind a feature assembler: one model from raw columns
    to probabilities, savable and loadable as a plain PipelineModel."""
    return PipelineModel(stages=[*extra_stages, assembler(features), *fitted_chain.stages])


def auc_evaluator() -> BinaryClassificationEvaluator:
    """Exact AUC (no binning) of the class-1 raw score."""
    return BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="label",
                                         metricName="areaUnderROC", numBins=0)


def holdout_auc(model, rows: DataFrame) -> float | None:
    """AUC of `model`'s class-1 score on `rows`; None when there are no rows
    or no model."""
    if model is None:
        return None
    scored = model.transform(rows)
    if scored.isEmpty():
        return None
    return float(auc_evaluator().evaluate(scored))


def run_concurrently(session, fn, items, parallelism: int):
    """Apply `fn` to each item from a pool of driver threads, so independent
    Spark jobs share the cluster; results keep the order of `items`."""
    if parallelism <= 1 or len(items) <= 1:
        return [fn(x) for x in items]
    with ThreadPool(min(parallelism, len(items))) as pool:
        return pool.map(inheritable_thread_target(session)(fn), items)


@dataclass(frozen=True)
class FoldScore:
    candidate_id: int
    fold: int
    n_fit: int
    n_validate: int
    auc: float | None


@dataclass
class Reduced:
    """Scaling and components fitted on some rows, and those rows reduced."""

    reducer: PipelineModel | None
    fit_rows: DataFrame | None
    val_rows: DataFrame | None
    n_fit: int
    n_validate: int


def _stored_reducer(session, path: str | None, k: int) -> PipelineModel | None:
    if path is None or not model_exists(session, path):
        return None
    try:
        model = PipelineModel.load(path)
    except Exception:
        return None
    return model if model.stages[1].getK() >= k else None


def _reduce(train: DataFrame, fold: int | None, k: int, stages_dir: str | None = None) -> Reduced:
    """Scaling and k components fitted on the rows outside `fold` (all rows
    when `fold` is None), and both sides reduced.  With `stages_dir`, fitted
    stages are kept there and later calls load them instead of refitting."""
    fit = train if fold is None else train.where(F.col("fold") != fold)
    if fit.isEmpty():
        n_val = 0 if fold is None else train.where(F.col("fold") == fold).count()
        return Reduced(None, None, None, 0, n_val)
    path = None if stages_dir is None else f"{stages_dir}/{'all' if fold is None else f'fold={fold}'}"
    reducer = _stored_reducer(train.sparkSession, path, k)
    if reducer is None:
        scaler = MinMaxScaler(inputCol="features", outputCol="scaled").fit(fit)
        reducer = PipelineModel(stages=[scaler, fit_pca(scaler.transform(fit), k)])
        if path is not None and not model_exists(train.sparkSession, path):
            try:
                reducer.write().save(path)
            except Exception:
                # Another job stored the same stages first.
                pass
    k_have = reducer.stages[1].getK()
    fit_c = _leading(reducer.transform(fit).select("label", "components"), k, k_have) \
        .persist(StorageLevel.MEMORY_AND_DISK)
    val_c = None
    n_val = 0
    if fold is not None:
        val = train.where(F.col("fold") == fold)
        val_c = _leading(reducer.transform(val).select("label", "components"), k, k_have) \
            .persist(StorageLevel.MEMORY_AND_DISK)
        n_val = val_c.count()
    return Reduced(reducer, fit_c, val_c, fit_c.count(), n_val)


def _release(reduced: Reduced) -> None:
    if reduced.fit_rows is not None:
        reduced.fit_rows.unpersist()
    if reduced.val_rows is not None:
        reduced.val_rows.unpersist()


def _leading(rows: DataFrame, k: int, k_max: int) -> DataFrame:
    return rows if k >= k_max else rows.withColumn("components", first_components("components", k))


def cross_validate(train: DataFrame, candidates: Sequence[Candidate], folds: int = 3,
                   parallelism: int = 8, with_full: bool = False, stages_dir: str | None = None,
                   k_fit: int | None = None):
    """Validation AUC of every candidate on every fold of `train`.

    `train` has the columns of `training_frame`.  For each fold, scaling and
    components are fitted on the other folds only.  With `with_full`, the
    same stages are also fitted on all of `train` at the same time, and
    (scores, reduced) is returned so a final fit can reuse them.

    With `stages_dir`, the per-fold stages are kept there for other jobs on
    the same rows; `k_fit` (at least every candidate's k) is then the k they
    are fitted with, so jobs tuning different families share them.
    """
    k_max = max(c.pca_k for c in candidates)
    k_stage = max(k_max, k_fit or 0)
    session = train.sparkSession
    targets = list(range(folds)) + ([None] if with_full else [])
    prepared = run_concurrently(session, lambda f: _reduce(train, f, k_stage, stages_dir), targets,
                                parallelism)

    def run(job):
        c, f = job
        part = prepared[f]
        auc = None
        if part.n_fit > 0 and part.n_validate > 0:
            model = fit_classifier(classifier(c, "components"), _leading(part.fit_rows, c.pca_k, k_stage))
            auc = holdout_auc(model, _leading(part.val_rows, c.pca_k, k_stage))
        return FoldScore(c.candidate_id, f, part.n_fit, part.n_validate, auc)

    try:
        jobs = [(c, f) for c in candidates for f in range(folds)]
        scores = run_concurrently(session, run, jobs, parallelism)
    finally:
        for part in prepared[:folds]:
            _release(part)
    if with_full:
        return scores, prepared[folds]
    return scores


def refit(best: Candidate, full: Reduced, train: DataFrame, seed: int = SEED) -> PipelineModel | None:
    """The winner's chain on all training rows, reusing the scaling and
    components already fitted there when they have the winner's k; None
    when there are no training rows."""
    try:
        if full.reducer is None:
            return None
        k_have = full.reducer.stages[1].getK()
        if k_have == best.pca_k:
            clf = fit_classifier(classifier(best, "components", seed=seed), full.fit_rows)
            return PipelineModel(stages=[*full.reducer.stages, clf])
        if k_have > best.pca_k:
            # The leading k of a larger decomposition are PCA(k)'s components.
            leading = VectorSlicer(inputCol="components", outputCol="leading", indices=list(range(best.pca_k)))
            rows = leading.transform(full.fit_rows)
            clf = fit_classifier(classifier(best, "leading", seed=seed), rows)
            return PipelineModel(stages=[*full.reducer.stages, leading, clf])
        return fit_chain(best, train, seed=seed)
    finally:
        _release(full)


def fit_on_all(c: Candidate, train: DataFrame, stages_dir: str | None = None,
               k_fit: int | None = None, seed: int = SEED) -> PipelineModel | None:
    """`c`'s chain fitted on all of `train`.  With `stages_dir`, the scaling
    and components fitted there on the same rows (with `k_fit`, at least
    `c`'s k) are reused, so only the classifier is fitted; None when there
    are no rows."""
    full = _reduce(train, None, max(c.pca_k, k_fit or 0), stages_dir)
    return refit(c, full, train, seed=seed)


def mean_scores(scores: Sequence[FoldScore]) -> dict[int, float | None]:
    """Unweighted mean fold AUC per candidate (None when a fold has no AUC)."""
    by: dict[int, list] = {}
    for s in scores:
        by.setdefault(s.candidate_id, []).append(s.auc)
    return {cid: (None if any(a is None for a in aucs) else sum(aucs) / len(aucs))
            for cid, aucs in by.items()}


def best_candidate(candidates: Sequence[Candidate], means: dict[int, float | None]) -> Candidate:
    """Highest mean AUC; the lowest candidate_id wins a tie."""
    def key(c: Candidate):
        m = means.get(c.candidate_id)
        return (-(m if m is not None else float("-inf")), c.candidate_id)
    return sorted(candidates, key=key)[0]
