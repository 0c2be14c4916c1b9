"""Model predictions alongside the ground truth, for evaluating model quality."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from stocktally.learning import descriptions, quantities, unit_costs
from stocktally.operators import fields, products
from stocktally.plans import gated
from stocktally.sources.scratch import materialize
from stocktally.sources.tables import TableFolder

DESCRIPTION_TRAIN_CUTOFF = "2025-02-01T00:00:00Z"
QUANTITY_TRAIN_CUTOFF = date(2024, 10, 1)


def learn_unit_costs(spark: SparkSession, folder: str) -> DataFrame:
    """Return each product's median counted cost and the cost predicted from its name."""
    tables = TableFolder(spark, folder)
    return unit_costs.estimate_costs(
        tables.read("products"), tables.read("stock_counts")
    )


def learn_product_from_description(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the product from the description for rows that are unresolved or arrived after the training period."""
    tables = TableFolder(spark, folder)
    keyed_df = products.with_product_key(fields.clean_fields(tables.read("raw_counts")))
    resolved_df = products.with_variant(keyed_df, gated.product_index(tables))
    is_before_cutoff = col("received_at") < lit(DESCRIPTION_TRAIN_CUTOFF).cast(
        "timestamp_ltz"
    )
    is_training = (is_before_cutoff & col("product_id").isNotNull()).alias(
        "is_training"
    )
    examples_df = materialize(
        resolved_df.select("row_id", "description", "product_id", is_training).dropna(
            subset="description"
        )
    )
    phrase_model = descriptions.fit_phrase_model(
        examples_df.filter("is_training"),
        *map(tables.read, ["products", "product_variants"])
    )
    predictions_df = descriptions.suggest_products(
        examples_df.filter(~col("is_training")), phrase_model
    )
    return predictions_df.select(
        "row_id",
        col("product_id").alias("known_product_id"),
        "suggested_product_id",
        "score",
    )


def forecast_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each count from October 2024 onward with the quantity forecast from earlier counts."""
    return quantities.forecast_quantities(
        TableFolder(spark, folder).read("stock_counts"), QUANTITY_TRAIN_CUTOFF
    )
