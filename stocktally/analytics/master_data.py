"""Master data checks for issues that no table constraint prevents: ambiguous keys, orphans and duplicates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, count, lit, struct

from stocktally.operators.components import connected_components
from stocktally.operators.joins import (
    skew_aware_join,
    first_per_key,
    semi_join,
    anti_join,
    union_all,
)
from stocktally.operators.products import select_index_entries
from stocktally.schemas import VARIANT_KEY
from stocktally.sources.tables import TableSource

# Foreign key relationships: entity -> (key columns, parent table, child tables).
REFERENCES = {
    "variant": (
        VARIANT_KEY,
        "product_variants",
        [
            "stock_counts",
            "stock_balances",
            "price_policies",
            "product_lots",
            "box_barcodes",
            "product_crosswalk",
        ],
    ),
    "product": (["product_id"], "products", ["product_variants"]),
    "company": (
        ["company_id"],
        "companies",
        ["stock_counts", "stock_balances", "price_policies"],
    ),
    "location": (
        ["location_id"],
        "stock_locations",
        ["stock_counts", "stock_balances"],
    ),
}


def ambiguous_keys(
    variants: DataFrame, box_barcodes: DataFrame, crosswalk: DataFrame
) -> DataFrame:
    """Return lookup keys that map to multiple variants, with the number of matches and the lowest variant key."""
    indexes = [
        ("barcode", select_index_entries(variants, "barcode")),
        ("barcode", select_index_entries(box_barcodes, "barcode")),
        ("external_id", select_index_entries(variants, "external_id")),
        ("variant_id", select_index_entries(variants, "variant_id")),
        (
            "legacy_code",
            select_index_entries(crosswalk, "product_code", "variant_code"),
        ),
    ]
    mappings = union_all(
        entries.withColumn("kind", lit(kind)) for kind, entries in indexes
    ).distinct()
    lookup_key = ["kind", "key1", "key2"]
    key_counts = first_per_key(
        mappings, lookup_key, VARIANT_KEY, count("*").alias("targets")
    )
    return key_counts.filter(col("targets") > 1).select(
        *lookup_key, "targets", *VARIANT_KEY
    )


def find_orphan_keys(tables: TableSource) -> DataFrame:
    """Return foreign keys missing from the master data, with the number of referencing rows per table."""
    orphan_dfs = []
    for kind, (key, parent_table, child_tables) in REFERENCES.items():
        foreign_keys = union_all(
            tables.read(child).select(lit(child).alias("table_name"), *key)
            for child in child_tables
        )
        orphans = anti_join(
            foreign_keys.dropna().groupBy("table_name", *key).count(),
            tables.read(parent_table),
            key,
        )
        orphan_dfs.append(
            orphans.select(
                "table_name",
                lit(kind).alias("kind"),
                concat_ws("/", *key).alias("missing_key"),
                col("count").alias("row_count"),
            )
        )
    return union_all(orphan_dfs)


def duplicate_variants(variants: DataFrame, box_barcodes: DataFrame) -> DataFrame:
    """Group variants into connected components, linked transitively by shared barcodes or external ids."""
    node = struct(*VARIANT_KEY).alias("node")
    key_sources = [
        (variants, "barcode"),
        (semi_join(box_barcodes, variants, VARIANT_KEY), "barcode"),
        (variants, "external_id"),
    ]
    node_keys = union_all(
        df.select(lit(column).alias("kind"), col(column).alias("key"), node)
        for df, column in key_sources
    ).dropna()
    # Link each node to the minimum node with the same key, which connects them all with one edge per node.
    min_nodes = node_keys.groupBy("kind", "key").agg(
        F.min("node").alias("other"), count("*").alias("holders")
    )
    edges = skew_aware_join(
        node_keys, min_nodes.filter(col("holders") > 1), ["kind", "key"], "inner"
    )
    components = connected_components(edges)

    component_sizes = components.groupBy("root").agg(
        (count("*") + 1).alias("group_size")
    )
    labelled_nodes = skew_aware_join(
        variants.select(node).distinct(), components, ["node"]
    )
    return skew_aware_join(
        labelled_nodes.withColumn("root", coalesce("root", "node")),
        component_sizes,
        ["root"],
    ).select(
        "node.*",
        *(col("root")[column].alias(f"group_{column}") for column in VARIANT_KEY),
        coalesce("group_size", lit(1)).alias("group_size"),
    )
