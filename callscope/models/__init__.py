"""ML jobs trained on call data. Each takes `(spark, source, output)` and writes its evaluation metrics to `output`."""
