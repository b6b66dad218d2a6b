"""Feature preparation: assembly, min-max bounds and scaling, principal
components with a fixed sign, category indices, indicators and polynomial
terms.

Fitted quantities (bounds, axes, category ranks) are model-sized: they grow
with the number of features or categories, never with the number of rows.
They are computed by distributed aggregates, reach the driver once, and are
applied to rows as literal column expressions or stock MLlib models, so
applying them needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.feature import MinMaxScaler, OneHotEncoder, SQLTransformer, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voxscreen.functions import sqltext
from voxscreen.operators.pca import fit_pca


def double_array(cols: Sequence[str]) -> Column:
    """The columns as one array of doubles, integers widened without change."""
    return F.expr(sqltext.double_array(cols))


def feature_vector(cols: Sequence[str]) -> Column:
    """The columns as one dense MLlib vector (same values as `assembler`)."""
    return array_to_vector(double_array(cols))


def assembler(cols: Sequence[str], output: str = "features") -> VectorAssembler:
    """MLlib stage that binds feature columns by name into one vector.

    A column listed twice appears twice; null or NaN input is an error.
    """
    return VectorAssembler(inputCols=list(cols), outputCol=output, handleInvalid="error")


def bounds_long(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """position (0-based), lo, hi, n: min, max and count of non-null, non-NaN
    values per column.

    The row is unpivoted into (position, value) pairs and aggregated by
    position, with partial aggregation in each task, so the plan stays small
    for any number of columns and each task ships one row per column.
    """
    valid = F.when(~F.isnan("value"), F.col("value"))
    return (df.select(F.posexplode(double_array(cols)).alias("position", "value"))
            .groupBy("position")
            .agg(F.min(valid).alias("lo"), F.max(valid).alias("hi"), F.count(valid).alias("n")))


def bounds_table(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """position, feature_name, min_value, max_value, n_valid: one row per column.

    Null and NaN values are ignored; a column without valid values has null bounds.
    """
    names = F.expr("array(" + ", ".join(sqltext.string_lit(c) for c in cols) + ")")
    return bounds_long(df, cols).select(
        (F.col("position") + 1).cast("int").alias("position"),
        F.element_at(names, F.col("position") + 1).alias("feature_name"),
        F.col("lo").alias("min_value"), F.col("hi").alias("max_value"), F.col("n").alias("n_valid"))


def fitted_bounds(df: DataFrame, cols: Sequence[str]) -> list[tuple[float | None, float | None]]:
    """(min, max) per column over non-null, non-NaN values, on the driver
    (one pair per feature: the size of a fitted scaler)."""
    found = {r["position"]: (r["lo"], r["hi"]) for r in bounds_long(df, cols).collect()}
    return [found.get(i, (None, None)) for i in range(len(cols))]


def scaled_array(cols: Sequence[str], bounds: Sequence[tuple[float | None, float | None]]) -> Column:
    """(x - min) / (max - min) per column, 0.5 where max = min, never clipped.

    NaN stays NaN; a column with unknown bounds gives null.
    """
    parts = []
    for c, (lo, hi) in zip(cols, bounds):
        x = sqltext.as_double(c)
        if lo is None or hi is None:
            parts.append("CAST(NULL AS DOUBLE)")
        elif hi == lo:
            parts.append(f"CASE WHEN isnan({x}) THEN {x} WHEN {x} IS NOT NULL THEN 0.5D END")
        else:
            parts.append(f"({x} - {sqltext.double_lit(lo)}) / {sqltext.double_lit(float(hi) - float(lo))}")
    return F.expr("array(" + ", ".join(parts) + ")")


def scale_and_reduce(vectors: DataFrame, k: int, input_col: str = "features") -> PipelineModel:
    """Fit min-max scaling then k principal axes on a vector column."""
    scaler = MinMaxScaler(inputCol=input_col, outputCol="scaled").fit(vectors)
    return PipelineModel(stages=[scaler, fit_pca(scaler.transform(vectors), k)])


def axis_signs(pc: np.ndarray) -> np.ndarray:
    """+1 or -1 per axis so that each axis's element of largest magnitude is positive."""
    idx = np.argmax(np.abs(pc), axis=0)
    signs = np.sign(pc[idx, np.arange(pc.shape[1])])
    signs[signs == 0] = 1.0
    return signs


def signed_axes(pca_model) -> tuple[np.ndarray, np.ndarray]:
    """Axes (d x k, signs fixed) and explained-variance shares of a PCA model."""
    pc = pca_model.pc.toArray()
    return pc * axis_signs(pc), pca_model.explainedVariance.toArray()


def signed_components(components: Column | str, signs: np.ndarray) -> Column:
    """A PCA output vector as an array with each axis's sign fixed."""
    col = F.col(components) if isinstance(components, str) else components
    sign_lit = F.expr(sqltext.double_array_of([float(s) for s in signs]))
    return F.zip_with(vector_to_array(col), sign_lit, lambda x, s: x * s)


def first_components(components: Column | str, k: int) -> Column:
    """The first k entries of a component vector, as a vector."""
    col = F.col(components) if isinstance(components, str) else components
    return array_to_vector(F.slice(vector_to_array(col), 1, k))


def category_ranks(df: DataFrame, col: str) -> DataFrame:
    """value, n_rows, index: categories ranked by descending row count, ties
    by ascending code point (binary string order), from 0.  Null, and any
    value unseen later, takes index n, the number of non-null categories.

    The window runs over the category table, one row per distinct value, so
    its size is that of the fitted model.
    """
    counts = df.groupBy(F.col(col).alias("value")).agg(F.count(F.lit(1)).alias("n_rows"))
    order = Window.orderBy(F.col("value").isNull(), F.desc("n_rows"), F.asc("value"))
    n_known = Window.partitionBy(F.lit(1))
    ranked = (counts
              .withColumn("_rank", F.row_number().over(order) - 1)
              .withColumn("_n", F.count("value").over(n_known)))
    return ranked.select(
        "value", "n_rows",
        F.when(F.col("value").isNull(), F.col("_n")).otherwise(F.col("_rank")).cast("double").alias("index"))


def category_labels(df: DataFrame, col: str) -> list[str]:
    """The fitted categories in index order (driver-side model of an indexer)."""
    ranks = category_ranks(df, col).where(F.col("value").isNotNull())
    return [r["value"] for r in ranks.orderBy("index").collect()]


def category_stages(df: DataFrame, columns: Sequence[str], output: str) -> list:
    """Stages of a training chain that turn categorical columns, of text or
    numbers, into one vector of indicators, fitted on `df`.

    Values rank as in `category_ranks`; nulls and unseen values have no
    indicator.  A column added at the end moves no earlier position."""
    # Each text gets a leading '=', as encoders take no empty label.
    labels = [[f"={label}" for label in category_labels(df.select(F.col(c).cast("string").alias(c)), c)] for c in columns]
    text, index, vector = ([f"_{c}_{kind}" for c in columns] for kind in ("text", "index", "vector"))
    marked = ", ".join(f"concat('=', CAST({sqltext.ident(c)} AS STRING)) AS {sqltext.ident(t)}" for c, t in zip(columns, text))
    return [SQLTransformer(statement=f"SELECT *, {marked} FROM __THIS__"),
            *[StringIndexerModel.from_labels(known, inputCol=t, outputCol=i, handleInvalid="keep")
              for known, t, i in zip(labels, text, index)],
            OneHotEncoder(inputCols=index, outputCols=vector, dropLast=True),
            VectorAssembler(inputCols=vector, outputCol=output)]


def index_column(value: Column | str, labels: Sequence[str]) -> Column:
    """Index of each value among fitted `labels`; n for null or unseen values."""
    col = F.col(value) if isinstance(value, str) else value
    n = len(labels)
    if n == 0:
        return F.lit(0.0)
    mapping = F.expr("map(" + ", ".join(f"{sqltext.string_lit(lab)}, {float(i)}D"
                                        for i, lab in enumerate(labels)) + ")")
    return F.coalesce(F.element_at(mapping, col), F.lit(float(n)))


def one_hot(index: Column | str, n: int) -> Column:
    """n indicator doubles: 1.0 at the index, all zeros for index n (unseen)."""
    col = F.col(index) if isinstance(index, str) else index
    if n == 0:
        return F.array().cast("array<double>")
    return F.transform(F.sequence(F.lit(0), F.lit(n - 1)),
                       lambda i: F.when(i.cast("double") == col, F.lit(1.0)).otherwise(F.lit(0.0)))


def degree2_terms(cols: Sequence[str]) -> list[Column]:
    """All monomials of degree one and two, ordered as MLlib's expansion:
    for each input j in turn, x_j, then x_i * x_j for i < j, then x_j^2.
    Width is d(d+3)/2 with no constant term."""
    xs = [F.col(c).cast("double") for c in cols]
    terms = []
    for j, xj in enumerate(xs):
        terms.append(xj)
        terms.extend(xs[i] * xj for i in range(j))
        terms.append(xj * xj)
    return terms
