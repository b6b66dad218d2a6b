"""Training, tuning and held-out evaluation of the screening models.

Rows are usable when their class is 0 or 1 and gender and every measurement
are non-null and not NaN.  A row is held out when h(0, recording_id) mod 100
>= 80 (see `voxscreen.functions.keys`), so one split serves training and
evaluation and repeated rows of a recording fall on one side.  Folds are
h(1, recording_id) mod 3.  Only model-sized results (fold scores, fitted
stages, one-row reports) come back to the driver.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import MinMaxScaler, OneHotEncoder, PolynomialExpansion, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxscreen import __version__, workspace
from voxscreen.columns import LABEL, RECORDING_KEY, SUBJECT_KEY
from voxscreen.functions.checks import all_present
from voxscreen.functions.keys import keyed_side
from voxscreen.operators import metrics
from voxscreen.operators.features import assembler
from voxscreen.operators.pca import fit_with_pca
from voxscreen.operators.rows import one_per_key
from voxscreen.operators.training import (
    PRESETS,
    SEED,
    Candidate,
    FoldScore,
    best_candidate,
    binary_label,
    candidates_from,
    chain,
    classifier,
    cross_validate,
    holdout_auc,
    mean_scores,
    fit_chain,
    fit_classifier,
    fit_on_all,
    refit,
    run_concurrently,
    scoring_model,
    training_frame,
)
from voxscreen.plans.common import parallelism, small_frame, voice, voice_features, voice_path
from voxscreen.plans.splits import rebalance
from voxscreen.sources.models import load_model, publish, published_model, registry_path, save_model
from voxscreen.sources.sinks import write_once
from voxscreen.sources.tables import read_table, table_path

LOGISTIC = PRESETS[0]


def _scored_columns(scored: DataFrame) -> DataFrame:
    return scored.select(
        "label",
        vector_to_array("rawPrediction")[1].alias("score"),
        vector_to_array("probability")[1].alias("probability"),
        "prediction")


def _report_row(scored: DataFrame) -> list:
    """[n, auc, f1, accuracy, log_loss] over labelled scored rows, one pass."""
    report = metrics.binary_report(metrics.add_group(_scored_columns(scored)), ["_all"],
                                   "label", "score", "probability", "prediction").collect()
    if not report:
        return [0, None, None, None, None]
    r = report[0]
    return [r["n"], r["auc"], r["f1"], r["accuracy"], r["log_loss"]]


def _side_counts(data: DataFrame) -> tuple[int, int]:
    counts = {r["side"]: r["count"] for r in data.groupBy("side").count().collect()}
    return counts.get("train", 0), counts.get("test", 0)


def _grid(spark: SparkSession, folder: str, family: str) -> list[Candidate]:
    try:
        found = candidates_from(read_table(spark, folder, "tuning_grid"), family)
    except AnalysisException as error:  # a folder without a grid uses the presets
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        found = []
    return found or [c for c in PRESETS if c.family == family]


def logistic_settings(spark: SparkSession, folder: str) -> Candidate:
    """The settings of the logistic model: the first that the folder's grid names, or the preset."""
    return _grid(spark, folder, "logistic")[0]


def _fold_stages(spark: SparkSession, folder: str) -> tuple[str, int]:
    """Where fitted per-fold scaling and components of this folder's
    labelled table are kept, and the k they are fitted with: the largest k
    of the tuning grid, so every family's tuning shares them."""
    key = workspace.table_key(spark, voice_path(folder))
    k_fit = max(c.pca_k for c in (_grid(spark, folder, None) or PRESETS))
    return f"{workspace.root(spark)}/fold_stages/v{__version__}/{key}/k{k_fit}", k_fit


def training_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The usable recordings, assembled for fitting (see `training_frame`) and
    stored in blocks of equal size, whatever the layout of the labelled table.

    The wide table is read once for each of its versions; every fit reads these rows.
    """
    df = voice(spark, folder)
    base = f"{workspace.root(spark)}/training_rows/v{__version__}/{workspace.table_key(spark, voice_path(folder))}"
    return write_once(rebalance(training_frame(df, voice_features(df), extra=["recorded_at"])), base)


def training_side(spark: SparkSession, folder: str) -> DataFrame:
    """The stored rows that models are fitted on; held-out ones are left out."""
    return training_rows(spark, folder).where("side = 'train'")


def _prepared(spark: SparkSession, folder: str):
    df = voice(spark, folder)
    return df, voice_features(df), training_rows(spark, folder).persist(StorageLevel.MEMORY_AND_DISK)


def holdout_report(spark: SparkSession, folder: str) -> DataFrame:
    """Train the logistic preset (scaling, 69 components, logistic regression
    with 20 iterations and regularisation 0.1) on the keyed training side and
    report n_test, auc, f1, accuracy and log_loss on the held-out side.
    Scaling and components fitted on the training side by a tuning job are
    reused, so only the logistic regression is fitted then."""
    _, _, data = _prepared(spark, folder)
    try:
        train = data.where(F.col("side") == "train")
        test = data.where(F.col("side") == "test")
        stages_dir, k_fit = _fold_stages(spark, folder)
        model = fit_on_all(LOGISTIC, train, stages_dir, k_fit)
        if model is None:
            row = [test.count(), None, None, None, None]
        else:
            row = _report_row(model.transform(test))
    finally:
        data.unpersist()
    return small_frame(spark, [row], "n_test bigint, auc double, f1 double, accuracy double, log_loss double")


def fit_family(spark: SparkSession, folder: str, family: str):
    """Tune `family` over its candidates by three-fold keyed validation, refit
    the winner on the whole training side and return everything a report
    needs: model, features, fold scores, the winner, counts and test AUC."""
    _, features, data = _prepared(spark, folder)
    try:
        train = data.where(F.col("side") == "train")
        test = data.where(F.col("side") == "test")
        candidates = _grid(spark, folder, family)
        stages_dir, k_fit = _fold_stages(spark, folder)
        scores, full = cross_validate(train, candidates, parallelism=parallelism(spark), with_full=True,
                                      stages_dir=stages_dir, k_fit=k_fit)
        means = mean_scores(scores)
        best = best_candidate(candidates, means)
        fitted = refit(best, full, train)
        n_train, n_test = _side_counts(data)
        test_auc = holdout_auc(fitted, test)
    finally:
        data.unpersist()
    model = scoring_model(features, fitted) if fitted is not None else None
    return {"model": model, "best": best if model is not None else None,
            "cv_auc": means[best.candidate_id],
            "scores": scores, "n_train": n_train, "n_test": n_test, "test_auc": test_auc}


def _save_and_publish(spark: SparkSession, folder: str, family: str, model) -> str | None:
    if model is None:
        return None
    path = f"{workspace.new_run_dir(spark, 'train_' + family)}/model"
    save_model(model, path)
    publish(model, registry_path(spark, voice_path(folder), family))
    return path


def train_logistic(spark: SparkSession, folder: str) -> DataFrame:
    """Train the logistic screening model with three-fold validation, save it
    (never over an existing model) and report n_train, n_test, cv_auc and the
    held-out test_auc."""
    out = fit_family(spark, folder, "logistic")
    _save_and_publish(spark, folder, "logistic", out["model"])
    return small_frame(spark, [[out["n_train"], out["n_test"], out["cv_auc"], out["test_auc"]]],
                       "n_train bigint, n_test bigint, cv_auc double, test_auc double")


def train_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Tune the random forest over its depth and tree-count candidates (12
    validation fits plus the refit), save the winner and report it."""
    out = fit_family(spark, folder, "forest")
    _save_and_publish(spark, folder, "forest", out["model"])
    b = out["best"] or Candidate(None, "forest", None)
    return small_frame(spark, [[out["n_train"], out["n_test"], b.candidate_id, b.max_depth, b.num_trees,
                                out["cv_auc"], out["test_auc"]]],
                       "n_train bigint, n_test bigint, best_candidate_id int, best_max_depth int, "
                       "best_num_trees int, best_cv_auc double, test_auc double")


def train_boosted(spark: SparkSession, folder: str) -> DataFrame:
    """Tune gradient-boosted trees over depth and round candidates (12
    validation fits plus the refit), save the winner and report it."""
    out = fit_family(spark, folder, "boosted")
    _save_and_publish(spark, folder, "boosted", out["model"])
    b = out["best"] or Candidate(None, "boosted", None)
    return small_frame(spark, [[out["n_train"], out["n_test"], b.candidate_id, b.max_depth, b.max_iter,
                                out["cv_auc"], out["test_auc"]]],
                       "n_train bigint, n_test bigint, best_candidate_id int, best_max_depth int, "
                       "best_max_iter int, best_cv_auc double, test_auc double")


def family_model(spark: SparkSession, folder: str, family: str):
    """The published model of `family` for this folder's labelled table,
    trained and published first when no training job has done so; None when
    the table has no usable training rows."""
    def train():
        if family == "logistic":
            # One candidate: validation cannot change the winner, so refit directly.
            _, features, data = _prepared(spark, folder)
            try:
                rows = data.where(F.col("side") == "train")
                if rows.isEmpty():
                    return None
                fitted = fit_chain(logistic_settings(spark, folder), rows)
            finally:
                data.unpersist()
            return scoring_model(features, fitted)
        # The winner comes from the stored validation scores, the same
        # folds and seeds a training job uses, so the refit is that job's model.
        candidates, scores = stored_fold_scores(spark, folder)
        best = best_candidate([c for c in candidates if c.family == family], mean_scores(scores))
        _, features, data = _prepared(spark, folder)
        try:
            rows = data.where(F.col("side") == "train")
            if rows.isEmpty():
                return None
            fitted = fit_chain(best, rows)
        finally:
            data.unpersist()
        return scoring_model(features, fitted)
    return published_model(spark, voice_path(folder), family, train)


def logistic_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Weights of L2-regularised logistic regression on min-max scaled
    features over all usable rows: the minimiser of mean log loss plus
    (0.1 / 2) * sum_j (w_j * s_j)^2, s_j the sample standard deviation of
    scaled feature j (intercept unpenalised).  The solver runs to
    convergence, so the weights are the minimiser itself rather than a
    20-iteration approximation."""
    df = voice(spark, folder)
    features = voice_features(df)
    data = training_frame(df, features).persist(StorageLevel.MEMORY_AND_DISK)
    if data.isEmpty():
        data.unpersist()
        return small_frame(spark, [], "term string, weight double")
    try:
        model = Pipeline(stages=[
            MinMaxScaler(inputCol="features", outputCol="scaled"),
            LogisticRegression(featuresCol="scaled", labelCol="label", regParam=0.1, elasticNetParam=0.0,
                               standardization=True, maxIter=1000, tol=1e-12, family="binomial"),
        ]).fit(data)
    finally:
        data.unpersist()
    lr = model.stages[-1]
    weights = lr.coefficients.toArray().tolist()
    rows = [[name, float(w)] for name, w in zip(features, weights)] + [["(intercept)", float(lr.intercept)]]
    return small_frame(spark, rows, "term string, weight double")


def _tree_fit(spark: SparkSession, folder: str, estimator) -> tuple:
    _, features, data = _prepared(spark, folder)
    try:
        n_train, n_test = _side_counts(data)
        if n_train == 0:
            return None, n_train, n_test, None
        model = fit_classifier(estimator.setFeaturesCol("features").setLabelCol("label"), data.where(F.col("side") == "train"))
        auc = holdout_auc(model, data.where(F.col("side") == "test"))
    finally:
        data.unpersist()
    return model, n_train, n_test, auc


def forest_fit(spark: SparkSession, folder: str) -> DataFrame:
    """A 50-tree random forest of depth at most 5 on the unscaled features of
    the training side; reports counts, the deepest tree and held-out AUC."""
    est = RandomForestClassifier(numTrees=50, maxDepth=5, impurity="gini", maxBins=32, bootstrap=True,
                                 featureSubsetStrategy="sqrt", seed=SEED)
    model, n_train, n_test, auc = _tree_fit(spark, folder, est)
    depth = max((t.depth for t in model.trees), default=0) if model is not None else None
    return small_frame(spark, [[n_train, n_test, est.getNumTrees(), depth, auc]],
                       "n_train bigint, n_test bigint, num_trees int, max_depth_seen int, test_auc double")


def boosted_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Gradient-boosted trees, 40 rounds of depth at most 3 with logistic loss
    and step 0.1, on the unscaled training-side features; held-out AUC of
    the margin."""
    est = GBTClassifier(maxIter=40, maxDepth=3, lossType="logistic", stepSize=0.1, maxBins=32,
                        subsamplingRate=1.0, featureSubsetStrategy="all", seed=SEED)
    model, n_train, n_test, auc = _tree_fit(spark, folder, est)
    return small_frame(spark, [[n_train, n_test, est.getMaxIter(), auc]],
                       "n_train bigint, n_test bigint, num_trees int, test_auc double")


def chain_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit assembly, scaling, 69 components and logistic regression as one
    ordered chain on the training side and describe each fitted stage.  The
    stages are built per call, so repeated calls never grow the chain."""
    df = voice(spark, folder)
    features = voice_features(df)
    rows = df.where(F.col(LABEL).isin(0, 1) & all_present(features)) \
             .where(keyed_side(RECORDING_KEY) == "train") \
             .select(*features, binary_label(LABEL)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n_fit = rows.count()
        stages = [assembler(features), *chain(LOGISTIC).getStages()]
        model = fit_with_pca(Pipeline(stages=stages), rows) if n_fit > 0 else None
    finally:
        rows.unpersist()
    if model is not None:
        widths = [len(features), len(features), model.stages[2].getK(), model.stages[3].numClasses]
    else:
        widths = [len(features), len(features), LOGISTIC.pca_k, 2]
    names = ["assemble", "scale", "components", "classifier"]
    return small_frame(spark, [[i + 1, names[i], widths[i], n_fit] for i in range(4)],
                       "stage_no int, stage string, output_width int, n_fit_rows bigint")


FOLD_SCORES_SCHEMA = "candidate_id int, fold int, n_fit bigint, n_validate bigint, auc double"


def stored_fold_scores(spark: SparkSession, folder: str) -> tuple[list[Candidate], list[FoldScore]]:
    """Validation AUC of every tuning candidate on every fold.

    The scores depend only on the labelled table, the grid and fixed seeds,
    so they are computed once per version of both tables and kept as a
    small table under the workspace; the tuning reports read it.
    """
    candidates = candidates_from(read_table(spark, folder, "tuning_grid"))
    key = f"{workspace.table_key(spark, voice_path(folder))}-" \
          f"{workspace.table_key(spark, table_path(folder, 'tuning_grid'))}"
    path = f"{workspace.root(spark)}/fold_scores/v{__version__}/{key}"
    try:
        rows = spark.read.parquet(path).collect()
        return candidates, [FoldScore(r["candidate_id"], r["fold"], r["n_fit"], r["n_validate"], r["auc"])
                            for r in rows]
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    _, _, data = _prepared(spark, folder)
    stages_dir, k_fit = _fold_stages(spark, folder)
    try:
        scores = cross_validate(data.where(F.col("side") == "train"), candidates,
                                parallelism=parallelism(spark), stages_dir=stages_dir, k_fit=k_fit)
    finally:
        data.unpersist()
    table = small_frame(spark, [[x.candidate_id, x.fold, x.n_fit, x.n_validate, x.auc] for x in scores],
                        FOLD_SCORES_SCHEMA)
    try:
        table.coalesce(1).write.parquet(path)
    except AnalysisException as error:  # another job stored the same scores first
        if error.getCondition() != "PATH_ALREADY_EXISTS":
            raise
    return candidates, scores


def grid_search_cv(spark: SparkSession, folder: str) -> DataFrame:
    """Mean three-fold validation AUC of every tuning candidate, scaling and
    components refitted inside each fold."""
    candidates, scores = stored_fold_scores(spark, folder)
    means = mean_scores(scores)
    return small_frame(spark, [[c.candidate_id, c.family, c.pca_k, means.get(c.candidate_id)]
                               for c in candidates],
                       "candidate_id int, family string, pca_k int, mean_auc double")


def cv_fold_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every candidate's validation AUC on each fold, with the fit and
    validation row counts."""
    _, scores = stored_fold_scores(spark, folder)
    return small_frame(spark, [[s.candidate_id, s.fold, s.n_fit, s.n_validate, s.auc] for s in scores],
                       FOLD_SCORES_SCHEMA)


def compare_models(spark: SparkSession, folder: str) -> DataFrame:
    """Choose each family's candidate by mean validation AUC on one shared
    split, refit it on the training side, score the held-out side and mark
    the family with the highest test AUC."""
    candidates, scores = stored_fold_scores(spark, folder)
    means = mean_scores(scores)
    _, features, data = _prepared(spark, folder)
    try:
        train = data.where(F.col("side") == "train")
        test = data.where(F.col("side") == "test")
        families = sorted({c.family for c in candidates})
        has_rows = not train.isEmpty()

        def refit_family(fam: str) -> list:
            best = best_candidate([c for c in candidates if c.family == fam], means)
            model = fit_chain(best, train) if has_rows else None
            return [fam, best.candidate_id if has_rows else None, holdout_auc(model, test)]

        results = run_concurrently(spark, refit_family, families, parallelism(spark))
    finally:
        data.unpersist()
    ranked = sorted(results, key=lambda r: (-(r[2] if r[2] is not None else float("-inf")), r[0]))
    winner = ranked[0][0] if ranked and ranked[0][2] is not None else None
    return small_frame(spark, [[f, cid, auc, f == winner] for f, cid, auc in results],
                       "family string, candidate_id int, test_auc double, is_best boolean")


def subject_split_train(spark: SparkSession, folder: str) -> DataFrame:
    """Train the logistic preset with whole speakers held out (side by a hash
    of subject_id) and report counts, shared speakers and held-out AUC."""
    df = voice(spark, folder)
    features = voice_features(df)
    data = training_frame(df, features, side_key=SUBJECT_KEY).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n_train, n_test = _side_counts(data)
        model = fit_chain(LOGISTIC, data.where(F.col("side") == "train")) if n_train else None
        auc = holdout_auc(model, data.where(F.col("side") == "test"))
        side = keyed_side(SUBJECT_KEY)
        shared = (df.where(F.col(LABEL).isin(0, 1) & all_present(features))
                  .groupBy(SUBJECT_KEY).agg(F.min(side).alias("lo"), F.max(side).alias("hi"))
                  .where(F.col("lo") != F.col("hi")).count())
    finally:
        data.unpersist()
    return small_frame(spark, [[n_train, n_test, shared, auc]],
                       "n_train bigint, n_test bigint, shared_subjects bigint, test_auc double")


def model_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the logistic preset on all usable rows, save it to a new folder,
    load it back and score every distinct usable landed line with both
    copies; the two probabilities agree bit for bit."""
    df = voice(spark, folder)
    features = voice_features(df)
    data = training_frame(df, features).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if data.isEmpty():
            return small_frame(spark, [], "upload_id bigint, row_no int, probability_before double, "
                                          "probability_after double")
        model = scoring_model(features, fit_chain(LOGISTIC, data))
    finally:
        data.unpersist()
    path = f"{workspace.new_run_dir(spark, 'model_roundtrip')}/model"
    save_model(model, path)
    loaded = load_model(path)
    lines = one_per_key(read_table(spark, folder, "upload_rows").where(all_present(features))
                        .select("upload_id", "row_no", *features), ["upload_id", "row_no"])
    produced = ["features", "scaled", "components", "rawPrediction", "probability", "prediction"]
    before = (model.transform(lines)
              .withColumn("probability_before", vector_to_array("probability")[1]).drop(*produced))
    return loaded.transform(before).select(
        "upload_id", "row_no", "probability_before",
        vector_to_array("probability")[1].alias("probability_after"))


SITE = "recording_site"


def train_logistic_with_site(spark: SparkSession, folder: str) -> DataFrame:
    """The logistic preset with recording-site indicators appended to the
    measurements: sites indexed by frequency on training rows (exact text,
    null and unseen sites all zeros), then scaling, 69 components and the
    classifier.  The saved model includes the site encoding."""
    df = voice(spark, folder)
    features = voice_features(df)
    rows = (df.where(F.col(LABEL).isin(0, 1) & all_present(features))
            .select(SITE, *features, binary_label(LABEL), keyed_side(RECORDING_KEY).alias("side"))
            .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        train = rows.where(F.col("side") == "train")
        n_train, n_test = _side_counts(rows)
        if n_train == 0:
            return small_frame(spark, [[0, n_test, 0, None]],
                               "n_train bigint, n_test bigint, n_sites int, test_auc double")
        stages = [StringIndexer(inputCol=SITE, outputCol="site_index", handleInvalid="keep",
                                stringOrderType="frequencyDesc"),
                  OneHotEncoder(inputCol="site_index", outputCol="site_vector", dropLast=True),
                  VectorAssembler(inputCols=[*features, "site_vector"], outputCol="features"),
                  *chain(LOGISTIC).getStages()]
        model = fit_with_pca(Pipeline(stages=stages), train)
        save_model(model, f"{workspace.new_run_dir(spark, 'train_logistic_with_site')}/model")
        auc = holdout_auc(model, rows.where(F.col("side") == "test"))
    finally:
        rows.unpersist()
    n_sites = len(model.stages[0].labels)
    return small_frame(spark, [[n_train, n_test, n_sites, auc]],
                       "n_train bigint, n_test bigint, n_sites int, test_auc double")


def train_logistic_poly(spark: SparkSession, folder: str) -> DataFrame:
    """The logistic preset on degree-two terms of all measurements: gender and
    every measurement are scaled and reduced to 69 components, and the
    components are expanded into all monomials of degree one and two before
    the classifier."""
    df = voice(spark, folder)
    features = voice_features(df)
    rows = (df.where(F.col(LABEL).isin(0, 1) & all_present(features))
            .select(*features, binary_label(LABEL), keyed_side(RECORDING_KEY).alias("side"))
            .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        train = rows.where(F.col("side") == "train")
        n_train, n_test = _side_counts(rows)
        d, auc = LOGISTIC.pca_k, None
        if n_train:
            scaler, pca, _ = chain(LOGISTIC).getStages()
            stages = [VectorAssembler(inputCols=features, outputCol="features"), scaler, pca,
                      PolynomialExpansion(degree=2, inputCol="components", outputCol="terms"),
                      classifier(LOGISTIC, "terms")]
            model = fit_with_pca(Pipeline(stages=stages), train)
            save_model(model, f"{workspace.new_run_dir(spark, 'train_logistic_poly')}/model")
            auc = holdout_auc(model, rows.where(F.col("side") == "test"))
    finally:
        rows.unpersist()
    return small_frame(spark, [[n_train, n_test, d, d * (d + 3) // 2, auc]],
                       "n_train bigint, n_test bigint, n_expanded int, width int, test_auc double")
