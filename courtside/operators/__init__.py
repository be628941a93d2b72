"""DataFrame-to-DataFrame operators: features, forms, metrics, quality checks."""
