"""Estimate a product's unit cost from its name, as a better fallback than 1.

Product type, brand and size affect price multiplicatively, so the model is a ridge regression of log cost on the
words in the name. Predictions are out-of-fold: each product is scored by a model trained on the other folds. This
prevents leakage of the product's own costs, so the estimate can also be used to validate them.
"""

from functools import partial

from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    pmod,
    stddev_pop,
    xxhash64,
)

from stocktally.functions.text import upper, words
from stocktally.operators.costs import DEFAULT_COST
from stocktally.operators.joins import union_all
from stocktally.operators.ranking import with_running_totals
from stocktally.session import run_concurrently
from stocktally.sources.scratch import materialize

# Ridge penalty, expressed as a number of zero-effect pseudo-observations (products) per word.
PRIOR_PRODUCTS = 0.3


def compute_median_costs(counts: DataFrame) -> DataFrame:
    """Return each product's exact median positive cost as ``known_cost``, taking the lower of two middle values."""
    histogram_df = (
        counts.filter(col("unit_cost") > 0).groupBy("product_id", "unit_cost").count()
    )
    ranked_df = with_running_totals(
        histogram_df, ["unit_cost"], {"rank": col("count")}, group=["product_id"]
    )
    cumulative = col("rank")
    total = col("rank_total")
    median_df = ranked_df.filter(
        ((cumulative - col("count")) * 2 < total) & (cumulative * 2 >= total)
    )
    return median_df.select("product_id", col("unit_cost").alias("known_cost"))


def estimate_costs(
    products: DataFrame, counts: DataFrame, folds: int = 5, features: int = 2**16
) -> DataFrame:
    """Return each product with its ``known_cost``, if any, and an ``estimated_cost`` that is always positive."""
    tokens_df = products.groupBy("product_id").agg(
        words(upper(F.min("product_name"))).alias("words")
    )
    examples = tokens_df.join(
        compute_median_costs(counts), "product_id", "left"
    ).withColumns(
        {"label": log("known_cost"), "fold": pmod(xxhash64("product_id"), lit(folds))}
    )
    hashing_tf = HashingTF(
        inputCol="words", outputCol="features", numFeatures=features, binary=True
    )
    examples = materialize(hashing_tf.transform(examples).drop("words"))
    estimates = run_concurrently(
        products.sparkSession,
        *(partial(_estimate_fold, examples, f) for f in range(folds))
    )
    return union_all(estimates)


def _estimate_fold(examples: DataFrame, fold: int) -> DataFrame:
    holdout_df = examples.filter(col("fold") == fold)
    train_df = examples.filter((col("fold") != fold) & col("label").isNotNull())
    num_rows, min_label, max_label, stddev = train_df.agg(
        count("*"), F.min("label"), F.max("label"), stddev_pop("label")
    ).first()
    if min_label == max_label:
        estimate = lit(float(DEFAULT_COST)) if num_rows == 0 else exp(lit(min_label))
    else:
        ridge = LinearRegression(
            solver="l-bfgs",
            maxIter=20,
            tol=1e-3,
            standardization=False,
            regParam=PRIOR_PRODUCTS * stddev / num_rows,
        )
        holdout_df = ridge.fit(train_df).transform(holdout_df)
        estimate = exp(greatest(lit(min_label), least("prediction", lit(max_label))))
    return holdout_df.select(
        "product_id", "known_cost", estimate.alias("estimated_cost")
    )
