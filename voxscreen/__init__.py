"""voxscreen: feature preparation, model selection, evaluation and scoring of
voice-screening recordings on Spark.

The library works on wide tables of precomputed speech measurements: it reads
them from Parquet or CSV, prepares features (assembly, min-max scaling,
principal components, categorical indicators, polynomial terms), tunes and
trains logistic regression, random forests and gradient-boosted trees by
keyed cross-validation, reports held-out measures as DataFrames, and scores
uploaded files in batch or as a stream.  Every job is a Spark DataFrame, MLlib
or Structured Streaming plan; only model-sized results reach the driver.
"""

__version__ = "0.4.0"

__all__ = ["columns", "workspace"]
