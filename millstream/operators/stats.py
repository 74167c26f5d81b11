"""Per-key Pearson correlation that stays defined on constant series."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def pearson_by_key(df: DataFrame, key: str, x: str, y: str) -> DataFrame:
    """Per key: n pairs and the Pearson correlation of x and y in double precision.

    The correlation is NULL when n < 2 or either variance is 0.  Population
    covariance and variances are merged with Spark's stable central-moment
    aggregates, which combine partially on the map side, so a hot key costs
    one small buffer per task.
    """
    xd, yd = F.col(x).cast("double"), F.col(y).cast("double")
    stats = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_pop(xd, yd).alias("_cov"),
        F.var_pop(xd).alias("_vx"),
        F.var_pop(yd).alias("_vy"),
    )
    defined = (F.col("n") >= 2) & (F.col("_vx") > 0) & (F.col("_vy") > 0)
    corr = F.when(defined, F.col("_cov") / F.sqrt(F.col("_vx") * F.col("_vy")))
    return stats.select(key, "n", corr.alias("corr"))
