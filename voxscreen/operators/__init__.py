"""DataFrame operators: features, splits, metrics, quality checks, training, scoring."""
