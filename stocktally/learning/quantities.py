"""Forecast the quantity of a variant at a site, so that outliers can be flagged for a recount.

Log quantity is modelled as a global mean plus additive effects for the site, the product, the variant and the
site-variant pair. Each effect is fitted to the residuals of the previous ones and shrunk toward 0 when it has
few observations, so unseen variants and sites fall back to the coarser effects.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    lit,
    log,
    median,
    try_divide,
    when,
)

from stocktally.operators.joins import skew_aware_join
from stocktally.schemas import SERIES_KEY, SITE_KEY, VARIANT_KEY
from stocktally.sources.scratch import materialize

# Grouping keys of each effect, and its shrinkage prior as a number of zero-effect pseudo-observations.
SHARED_EFFECTS = [(SITE_KEY, 20.0), (["product_id"], 0.5), (VARIANT_KEY, 1.0)]
SERIES_PRIOR = 3.0


def aggregate_daily_quantities(counts_df: DataFrame) -> DataFrame:
    """Sum the positive quantities per site, variant and day."""
    positive_df = counts_df.filter(col("quantity") > 0)
    return positive_df.groupBy(*SERIES_KEY, "count_date").agg(
        F.sum("quantity").alias("quantity")
    )


def forecast_quantities(counts_df: DataFrame, start_date: date) -> DataFrame:
    """Return the observations from ``start_date`` on, with an ``expected_quantity`` fitted on the earlier ones."""
    daily_df = materialize(aggregate_daily_quantities(counts_df))
    is_training = col("count_date") < lit(start_date.isoformat()).cast("date")
    log_quantity = when(is_training, log("quantity"))
    # A series has at most one observation per day. The median is robust to data entry errors.
    series_df = materialize(
        daily_df.groupBy(*SERIES_KEY).agg(
            median(log_quantity).alias("typical"), count(log_quantity).alias("weight")
        )
    )
    weight, level = col("weight"), col("level")
    weighted_residual = coalesce(weight * (col("typical") - level), lit(0.0))
    global_mean = series_df.agg(
        try_divide(F.sum(weight * col("typical")), F.sum(weight))
    ).first()[0]
    series_df = series_df.withColumn("level", lit(global_mean or 0.0))
    for keys, prior in SHARED_EFFECTS:
        effects_df = series_df.groupBy(*keys).agg(
            (F.sum(weighted_residual) / (F.sum(weight) + prior)).alias("effect")
        )
        series_df = skew_aware_join(series_df, effects_df, keys).withColumn(
            "level", level + col("effect")
        )
        series_df = materialize(series_df.drop("effect"))
    expected = exp(level + weighted_residual / (weight + SERIES_PRIOR)).alias(
        "expected_quantity"
    )
    return daily_df.filter(~is_training).join(
        series_df.select(*SERIES_KEY, expected), SERIES_KEY
    )
