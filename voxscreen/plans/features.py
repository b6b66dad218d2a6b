"""Feature preparation jobs over the labelled recordings and landed lines.

Features are gender followed by the measurements, in table order.  Bounds,
axes and category ranks are fitted by distributed aggregates and applied as
expressions or MLlib models; no job gathers rows on the driver.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voxscreen import __version__, workspace
from voxscreen.columns import LABEL, LINE_KEY, RECORDING_KEY, features_except
from voxscreen.functions.checks import all_non_null, all_present, invalid_columns
from voxscreen.functions.keys import keyed_side
from voxscreen.functions.sqltext import string_lit
from voxscreen.operators.features import (
    category_stages,
    axis_signs,
    bounds_long,
    bounds_table,
    category_labels,
    category_ranks,
    degree2_terms,
    double_array,
    feature_vector,
    fitted_bounds,
    index_column,
    scale_and_reduce,
    scaled_array,
    signed_axes,
    signed_components,
)
from voxscreen.operators.features import one_hot as indicators
from voxscreen.plans.common import small_frame, voice, voice_features, voice_path
from voxscreen.sources.models import model_exists
from voxscreen.sources.sinks import write_parquet
from voxscreen.sources.tables import read_table

SITE = "recording_site"
PCA_K = 69
EXPORT_K = 78
EXPORT_LIST = "component_export"


def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    """recording_id and the 753 features as one array of doubles for every
    row that can be assembled (no null, no NaN), repeats included.

    One pass over the wide table writes every row once, partitioned by
    outcome: <run>/rows/outcome=assembled holds the feature arrays,
    <run>/rows/outcome=quarantine the set-aside rows with the names of their
    null or NaN columns.  The result reads back the assembled part.
    """
    df = voice(spark, folder)
    features = voice_features(df)
    ok = all_present(features)
    rows = df.select(RECORDING_KEY,
                     F.when(ok, double_array(features)).alias("features"),
                     F.when(~ok, invalid_columns(features)).alias("invalid_columns"),
                     F.when(ok, F.lit("assembled")).otherwise(F.lit("quarantine")).alias("outcome"))
    target = f"{workspace.new_run_dir(spark, 'assemble_features')}/rows"
    write_parquet(rows, target, partition_by=["outcome"])
    return (spark.read.schema(rows.schema).parquet(target).where(F.col("outcome") == "assembled")
            .select(RECORDING_KEY, "features"))


def minmax_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Per feature: position, name and the min and max over all labelled
    rows, null and NaN values ignored (null bounds when none is valid)."""
    df = voice(spark, folder)
    return bounds_table(df, voice_features(df)).drop("n_valid")


def minmax_scale(spark: SparkSession, folder: str) -> DataFrame:
    """Rescale each landed line (all 753 features non-null) with bounds from
    the labelled rows: (x - min) / (max - min), 0.5 for a constant feature,
    never clipped; NaN stays NaN."""
    df = voice(spark, folder)
    features = voice_features(df)
    bounds = fitted_bounds(df, features)
    lines = read_table(spark, folder, "upload_rows").where(all_non_null(features))
    return (lines.select(*LINE_KEY, scaled_array(features, bounds).alias("scaled"))
            .dropDuplicates(list(LINE_KEY)))


def constant_features(spark: SparkSession, folder: str) -> DataFrame:
    """Features whose non-null, non-NaN labelled values are all one value."""
    df = voice(spark, folder)
    features = voice_features(df)
    names = F.expr("array(" + ", ".join(string_lit(f) for f in features) + ")")
    return (bounds_long(df, features)
            .where((F.col("n") > 0) & (F.col("lo") == F.col("hi")))
            .select(F.element_at(names, F.col("position") + 1).alias("feature_name"),
                    F.col("lo").alias("value")))


def _fit_components(spark: SparkSession, folder: str, df: DataFrame, features: list[str], k: int):
    """Scaling and k axes fitted on rows with every feature present; None
    when there is no such row.

    The fitted stages are kept under the workspace, keyed by the version of
    the labelled table, so the variance report, the loadings and the
    projection of uploads share one fit.
    """
    path = (f"{workspace.root(spark)}/labelled_stages/v{__version__}/"
            f"{workspace.table_key(spark, voice_path(folder))}/k{k}")
    if model_exists(spark, path):
        try:
            return PipelineModel.load(path)
        except Exception:
            pass
    rows = df.where(all_present(features)).select(feature_vector(features).alias("features"))
    if rows.isEmpty():
        return None
    model = scale_and_reduce(rows, k)
    if not model_exists(spark, path):
        try:
            model.write().save(path)
        except Exception:
            # Another job stored the same stages first.
            pass
    return model


def pca_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Share of variance explained by each of the top 69 principal axes of
    the min-max scaled recordings (usable rows, repeats included)."""
    df = voice(spark, folder)
    model = _fit_components(spark, folder, df, voice_features(df), PCA_K)
    if model is None:
        return small_frame(spark, [], "component int, explained double")
    explained = model.stages[1].explainedVariance.toArray()
    return small_frame(spark, [[i + 1, float(v)] for i, v in enumerate(explained)],
                       "component int, explained double")


def pca_loadings(spark: SparkSession, folder: str) -> DataFrame:
    """The 69 principal axes as (component, position, feature_name, loading),
    each axis signed so its largest-magnitude element is positive."""
    df = voice(spark, folder)
    features = voice_features(df)
    model = _fit_components(spark, folder, df, features, PCA_K)
    if model is None:
        return small_frame(spark, [], "component int, position int, feature_name string, loading double")
    axes, _ = signed_axes(model.stages[1])
    d, k = axes.shape
    table = pd.DataFrame({
        "component": np.repeat(np.arange(1, k + 1, dtype=np.int32), d),
        "position": np.tile(np.arange(1, d + 1, dtype=np.int32), k),
        "feature_name": np.tile(np.array(features, dtype=object), k),
        "loading": axes.T.reshape(-1),
    })
    return spark.createDataFrame(table, schema="component int, position int, feature_name string, loading double")


def pca_project(spark: SparkSession, folder: str) -> DataFrame:
    """Project landed lines (all features non-null, not NaN) onto 69 signed
    axes fitted on the scaled labelled rows, without centring."""
    df = voice(spark, folder)
    features = voice_features(df)
    model = _fit_components(spark, folder, df, features, PCA_K)
    if model is None:
        return small_frame(spark, [], "upload_id bigint, row_no int, components array<double>")
    signs = axis_signs(model.stages[1].pc.toArray())
    lines = (read_table(spark, folder, "upload_rows").where(all_present(features))
             .select(*LINE_KEY, feature_vector(features).alias("features"))
             .dropDuplicates(list(LINE_KEY)))
    return model.transform(lines).select(*LINE_KEY, signed_components("components", signs).alias("components"))


def string_index(spark: SparkSession, folder: str) -> DataFrame:
    """Recording sites ranked by row count (ties by code point), exact text;
    null takes the extra index n."""
    ranks = category_ranks(voice(spark, folder), SITE)
    return ranks.select(F.col("value").alias(SITE), "n_rows", F.col("index").alias("site_index"))


def one_hot(spark: SparkSession, folder: str) -> DataFrame:
    """Per recording, n site indicators (n fitted sites): 1.0 at its site's
    index, all zeros for a missing or unseen site."""
    df = voice(spark, folder)
    labels = category_labels(df, SITE)
    return (df.select(RECORDING_KEY, SITE).dropDuplicates([RECORDING_KEY])
            .select(RECORDING_KEY, indicators(index_column(SITE, labels), len(labels)).alias("site_vector")))


def encode_categoricals(spark: SparkSession, folder: str) -> DataFrame:
    """Indicators of recording site then of gender (read as text), each
    column indexed by its own frequency ranking, concatenated."""
    df = voice(spark, folder).withColumn("_gender_text", F.col("gender").cast("string"))
    parts = []
    for col in (SITE, "_gender_text"):
        labels = category_labels(df, col)
        parts.append(indicators(index_column(col, labels), len(labels)))
    return (df.select(RECORDING_KEY, SITE, "_gender_text").dropDuplicates([RECORDING_KEY])
            .select(RECORDING_KEY, F.concat(*parts).alias("encoded")))


PART_CATEGORIES = ("p_brand", "p_type", "p_size")


def encode_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Brand, type and size of every part as one indicator vector, fitted on the
    training side: its width and the positions that hold 1."""
    parts = read_table(spark, folder, "part").select("p_partkey", *PART_CATEGORIES)
    seen = parts.where(keyed_side("p_partkey") == "train")
    encoded = Pipeline(stages=category_stages(seen, PART_CATEGORIES, "encoded")).fit(seen).transform(parts)
    active = "filter(transform(cells, (x, i) -> if(x = 1, i, null)), i -> i is not null)"
    return (encoded.select("p_partkey", vector_to_array("encoded").alias("cells"))
            .selectExpr("p_partkey", "size(cells) as width", f"{active} as active"))


def polynomial_expand(spark: SparkSession, folder: str) -> DataFrame:
    """All degree-one and degree-two monomials of ppe, dfa and rpde (9 terms,
    no constant) per recording whose three inputs are non-null."""
    inputs = ["ppe", "dfa", "rpde"]
    df = voice(spark, folder).select(RECORDING_KEY, *inputs).dropDuplicates([RECORDING_KEY])
    return (df.where(F.col("ppe").isNotNull() & F.col("dfa").isNotNull() & F.col("rpde").isNotNull())
            .select(RECORDING_KEY, F.array(*degree2_terms(inputs)).alias("poly")))


def features_except_label(spark: SparkSession, folder: str) -> DataFrame:
    """The labelled table's feature columns: all but the label (matched
    without regard to case) and the identifying and descriptive columns."""
    names = features_except(voice(spark, folder), LABEL)
    return small_frame(spark, [[i + 1, n] for i, n in enumerate(names)], "position int, column_name string")


def features_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve the named list 'component_export' against the labelled table:
    found when the table has that exact column, kept for a name's first entry."""
    columns = voice(spark, folder).columns
    entries = (read_table(spark, folder, "feature_lists").where(F.col("list_name") == EXPORT_LIST)
               .dropDuplicates(["position"]))
    first = Window.partitionBy("feature_name").orderBy("position")
    return entries.select(
        "position", "feature_name",
        F.col("feature_name").isin(columns).alias("found"),
        (F.row_number().over(first) == 1).alias("kept"))


def label_cast(spark: SparkSession, folder: str) -> DataFrame:
    """recording_id, class and the class as a double label, for every row."""
    return voice(spark, folder).select(RECORDING_KEY, LABEL, F.col(LABEL).cast("double").alias("label"))


def _export(spark: SparkSession, folder: str, distinct: bool) -> DataFrame:
    df = voice(spark, folder)
    entries = (read_table(spark, folder, "feature_lists")
               .where(F.col("list_name") == EXPORT_LIST).select("position", "feature_name")
               .dropDuplicates(["position"]))
    names = [r["feature_name"] for r in entries.orderBy("position").collect()]
    if distinct:
        names = list(dict.fromkeys(names))
    used = df.where(all_present(names))
    if used.isEmpty():
        return small_frame(spark, [], "recording_id bigint, components array<double>")
    vectors = used.withColumn("features", feature_vector(names))
    model = scale_and_reduce(vectors, EXPORT_K)
    signs = axis_signs(model.stages[1].pc.toArray())
    out = model.transform(vectors).withColumn("components", signed_components("components", signs))
    target = f"{workspace.new_run_dir(spark, 'export_components')}/components"
    write_parquet(out.select(*df.columns, "features", "scaled",
                             F.col("components").alias("components")), target)
    return spark.read.parquet(target).select(RECORDING_KEY, "components")


def export_components(spark: SparkSession, folder: str) -> DataFrame:
    """Fit scaling and 78 signed principal components on the 104-name export
    list (one name listed twice) over usable rows, write every input column
    with the assembled, scaled and component vectors as a new Parquet table,
    and return recording_id with its components."""
    return _export(spark, folder, distinct=False)


def export_components_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """As `export_components`, with each listed name taken once (103
    inputs), so no measurement counts double in the components."""
    return _export(spark, folder, distinct=True)



def upload_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Per feature, how many scorable landed lines fall below the smallest or
    above the largest value seen in the labelled recordings.  Scaling does
    not clip, so such values reach the model outside [0, 1]; a rising share
    shows uploads leaving the range the model was fitted on.

    Lines are reduced to (key, feature array) and de-duplicated, then
    unpivoted and counted by feature position with partial aggregation; the
    bounds table has one row per feature, a size fixed by the schema.
    """
    df = voice(spark, folder)
    features = voice_features(df)
    bounds = bounds_table(df, features).select("position", "feature_name", "min_value", "max_value")
    lines = (read_table(spark, folder, "upload_rows").where(all_present(features))
             .select(*LINE_KEY, double_array(features).alias("x")).dropDuplicates(list(LINE_KEY)))
    cells = lines.select(F.posexplode("x").alias("p", "value")).select(
        (F.col("p") + 1).cast("int").alias("position"), "value")
    joined = cells.join(F.broadcast(bounds), "position")
    counts = joined.groupBy("position", "feature_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("value") < F.col("min_value")).alias("n_below"),
        F.count_if(F.col("value") > F.col("max_value")).alias("n_above"))
    return counts.select("position", "feature_name", "n_lines", "n_below", "n_above",
                         ((F.col("n_below") + F.col("n_above")) / F.col("n_lines")).alias("share_outside"))


# Reference SQL (DuckDB) stating the same results over the tables, used by
# the tests to check the jobs above.  FEATURE_COLUMNS_SQL lists the feature
# columns in table order.

FEATURE_COLUMNS_SQL = """
SELECT row_number() OVER (ORDER BY ordinal_position)::INTEGER AS position, column_name
FROM information_schema.columns
WHERE table_name = 'voice_train'
  AND lower(column_name) NOT IN ('class', 'recording_id', 'subject_id', 'recording_site', 'recorded_at')
"""

LABEL_CAST_SQL = "SELECT recording_id, class, class::DOUBLE AS label FROM voice_train"

SITE_RANKS_SQL = """
WITH c AS (SELECT recording_site, count(*) AS n_rows FROM voice_train GROUP BY recording_site),
k AS (SELECT count(*) AS n FROM c WHERE recording_site IS NOT NULL)
SELECT recording_site, n_rows,
       CASE WHEN recording_site IS NULL THEN (SELECT n FROM k)
            ELSE row_number() OVER (ORDER BY recording_site IS NULL, n_rows DESC,
                                             recording_site COLLATE "binary") - 1 END::DOUBLE AS site_index
FROM c
"""

BASELINE_POLYNOMIAL_SQL = """
SELECT DISTINCT recording_id,
       [ppe, ppe * ppe, dfa, ppe * dfa, dfa * dfa, rpde, ppe * rpde, dfa * rpde, rpde * rpde] AS poly
FROM voice_train WHERE ppe IS NOT NULL AND dfa IS NOT NULL AND rpde IS NOT NULL
"""

FEATURE_BOUNDS_SQL = f"""
WITH f AS ({FEATURE_COLUMNS_SQL}),
u AS (UNPIVOT (SELECT COLUMNS(lambda c: lower(c) NOT IN ('class', 'recording_id', 'subject_id',
                                                         'recording_site', 'recorded_at'))::DOUBLE
               FROM voice_train)
      ON COLUMNS(*) INTO NAME feature_name VALUE v),
b AS (SELECT feature_name, min(v) AS min_value, max(v) AS max_value FROM u WHERE NOT isnan(v)
      GROUP BY feature_name)
SELECT f.position, f.column_name AS feature_name, b.min_value, b.max_value
FROM f LEFT JOIN b ON b.feature_name = f.column_name
"""

CONSTANT_FEATURES_SQL = f"""
SELECT feature_name, min_value AS value FROM ({FEATURE_BOUNDS_SQL}) WHERE min_value = max_value
"""

SITE_VECTORS_SQL = f"""
WITH r AS ({SITE_RANKS_SQL}),
n AS (SELECT count(*) AS n FROM r WHERE recording_site IS NOT NULL),
d AS (SELECT DISTINCT recording_id, recording_site FROM voice_train)
SELECT d.recording_id,
       list_transform(range((SELECT n FROM n)),
                      lambda i: CASE WHEN i = r.site_index THEN 1.0 ELSE 0.0 END)::DOUBLE[] AS site_vector
FROM d LEFT JOIN r ON r.recording_site = d.recording_site
"""

CATEGORICAL_INDICATORS_SQL = """
WITH s AS (SELECT recording_site AS v, count(*) AS c FROM voice_train
           WHERE recording_site IS NOT NULL GROUP BY 1),
sr AS (SELECT v, row_number() OVER (ORDER BY c DESC, v COLLATE "binary") - 1 AS i FROM s),
g AS (SELECT gender::VARCHAR AS v, count(*) AS c FROM voice_train WHERE gender IS NOT NULL GROUP BY 1),
gr AS (SELECT v, row_number() OVER (ORDER BY c DESC, v COLLATE "binary") - 1 AS i FROM g),
d AS (SELECT DISTINCT recording_id, recording_site, gender::VARCHAR AS gender FROM voice_train)
SELECT d.recording_id,
       list_concat(
         list_transform(range((SELECT count(*) FROM s)), lambda x: CASE WHEN x = sr.i THEN 1.0 ELSE 0.0 END),
         list_transform(range((SELECT count(*) FROM g)), lambda x: CASE WHEN x = gr.i THEN 1.0 ELSE 0.0 END)
       )::DOUBLE[] AS encoded
FROM d LEFT JOIN sr ON sr.v = d.recording_site LEFT JOIN gr ON gr.v = d.gender
"""

ASSEMBLED_ROWS_SQL = f"""
WITH f AS ({FEATURE_COLUMNS_SQL}),
v AS (SELECT row_number() OVER () AS row_id, * FROM voice_train),
w AS (SELECT row_id, recording_id,
             COLUMNS(lambda c: lower(c) NOT IN ('class', 'recording_id', 'subject_id', 'recording_site',
                                                'recorded_at', 'row_id'))::DOUBLE
      FROM v),
u AS (SELECT * FROM w UNPIVOT INCLUDE NULLS (x FOR feature_name IN (COLUMNS(* EXCLUDE (row_id, recording_id)))))
SELECT recording_id, list(x ORDER BY f.position) AS features
FROM u JOIN f ON f.column_name = u.feature_name
GROUP BY row_id, recording_id
HAVING count(*) FILTER (WHERE x IS NULL OR isnan(x)) = 0
"""

EXPORT_LIST_ENTRIES_SQL = """
WITH l AS (SELECT DISTINCT position::INTEGER AS position, feature_name FROM feature_lists
           WHERE list_name = 'component_export')
SELECT position, feature_name,
       feature_name IN (SELECT column_name FROM information_schema.columns
                        WHERE table_name = 'voice_train') AS found,
       position = min(position) OVER (PARTITION BY feature_name) AS kept
FROM l
"""

# Every feature cell of the labelled table and of the landed lines, one row
# per (row, feature), nulls kept, values as doubles; building blocks of the
# SQL below and of the quality and intake SQL.
VOICE_CELLS_SQL = f"""
SELECT v.row_id, v.recording_id, v.class, f.position, f.column_name AS feature_name, v.x
FROM (SELECT * FROM (SELECT row_number() OVER () AS row_id, recording_id, class,
                            TRY_CAST(COLUMNS(lambda c: lower(c) NOT IN ('class', 'recording_id', 'subject_id',
                                                                        'recording_site', 'recorded_at'))
                                     AS DOUBLE)
                     FROM voice_train)
      UNPIVOT INCLUDE NULLS (x FOR feature_name IN (COLUMNS(* EXCLUDE (row_id, recording_id, class))))) v
JOIN ({FEATURE_COLUMNS_SQL}) f ON f.column_name = v.feature_name
"""

LANDED_CELLS_SQL = f"""
SELECT v.upload_id, v.row_no, f.position, f.column_name AS feature_name, v.x
FROM (SELECT * FROM (SELECT row_number() OVER () AS row_id, upload_id, row_no,
                            TRY_CAST(COLUMNS(lambda c: c NOT IN ('upload_id', 'row_no', 'arrived_at')) AS DOUBLE)
                     FROM upload_rows)
      UNPIVOT INCLUDE NULLS (x FOR feature_name IN (COLUMNS(* EXCLUDE (row_id, upload_id, row_no))))) v
JOIN ({FEATURE_COLUMNS_SQL}) f ON f.column_name = v.feature_name
"""

SCALED_LINES_SQL = f"""
WITH b AS ({FEATURE_BOUNDS_SQL}),
d AS (SELECT DISTINCT upload_id, row_no, position, x FROM ({LANDED_CELLS_SQL}))
SELECT d.upload_id, d.row_no,
       list(CASE WHEN b.max_value = b.min_value THEN 0.5
                 ELSE (d.x - b.min_value) / (b.max_value - b.min_value) END ORDER BY d.position) AS scaled
FROM d JOIN b ON b.position = d.position
GROUP BY d.upload_id, d.row_no
HAVING count(*) FILTER (WHERE d.x IS NULL) = 0
"""

UPLOAD_DRIFT_SQL = f"""
WITH b AS ({FEATURE_BOUNDS_SQL}),
c AS (SELECT DISTINCT upload_id, row_no, position, x FROM ({LANDED_CELLS_SQL})),
ok AS (SELECT upload_id, row_no FROM c GROUP BY upload_id, row_no
       HAVING count(*) FILTER (WHERE x IS NULL OR isnan(x)) = 0),
n AS (SELECT b.position, b.feature_name, count(*) AS n_lines,
             count(*) FILTER (WHERE c.x < b.min_value) AS n_below,
             count(*) FILTER (WHERE c.x > b.max_value) AS n_above
      FROM c JOIN ok ON ok.upload_id = c.upload_id AND ok.row_no = c.row_no
      JOIN b ON b.position = c.position
      GROUP BY b.position, b.feature_name)
SELECT position, feature_name, n_lines, n_below, n_above, (n_below + n_above) / n_lines AS share_outside FROM n
"""

PART_INDICATORS_SQL = """
WITH v AS (SELECT p_partkey, 0 AS c, p_brand::VARCHAR AS value FROM part
           UNION ALL SELECT p_partkey, 1, p_type::VARCHAR FROM part
           UNION ALL SELECT p_partkey, 2, p_size::VARCHAR FROM part),
k AS (SELECT c, value, row_number() OVER (PARTITION BY c ORDER BY count(*) DESC, value) - 1 AS place
      FROM v WHERE value IS NOT NULL AND ('0x' || substr(md5('0:' || p_partkey::VARCHAR), 1, 8))::BIGINT % 100 < 80
      GROUP BY c, value),
s AS (SELECT c, sum(count(*)) OVER (ORDER BY c) - count(*) AS earlier FROM k GROUP BY c)
SELECT p_partkey, (SELECT count(*) FROM k)::INTEGER AS width,
       coalesce(list((place + earlier)::INTEGER ORDER BY c) FILTER (WHERE place IS NOT NULL), []) AS active
FROM v LEFT JOIN k USING (c, value) LEFT JOIN s USING (c) GROUP BY p_partkey
"""
