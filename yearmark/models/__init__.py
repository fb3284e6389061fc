"""Regressors implemented as `pyspark.ml` stages.

They use MLlib's default column names (`features`, `label` and `prediction`),
so any MLlib regressor is a drop-in replacement.
"""
