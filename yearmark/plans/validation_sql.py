"""DuckDB SQL for the cross-validated mean predictor."""

CROSS_VALIDATED_MEAN_SQL = """
WITH folded AS (
    SELECT year, (ntile(5) OVER (ORDER BY paper_id) - 1)::INT AS fold
    FROM papers_train WHERE year IS NOT NULL QUALIFY count(*) OVER () >= 5),
scored AS (
    SELECT *, (sum(year) OVER () - sum(year) OVER own) / (count(*) OVER () - count(*) OVER own) AS predicted
    FROM folded WINDOW own AS (PARTITION BY fold)),
folds AS (
    SELECT fold, count(*) AS n, predicted, avg(abs(year - predicted)) AS mae FROM scored GROUP BY fold, predicted)
SELECT *, avg(mae) OVER () AS cv_mae, stddev_pop(mae) OVER () AS cv_std FROM folds
"""
