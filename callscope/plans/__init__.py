"""Batch jobs. Each takes `(spark, source)` plus job-specific settings and returns a DataFrame.

Jobs with an `output` argument also write their results to that directory.
"""
