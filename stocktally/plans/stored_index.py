"""A persisted lookup index of all product keys, shared across imports so that they do not each rebuild it.

The index is bucketed and sorted by its key, so an import shuffles only its own rows. Each refresh writes a new
folder and then updates the store's pointer, so an interrupted refresh leaves the old index intact. The index records
a fingerprint of its master data files, and imports skip it once those change, so it never returns stale results.
"""

from hashlib import sha256
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, struct, when
from pyspark.sql.types import StructType

from stocktally.operators import costs, products
from stocktally.operators.products import LOOKUP_KEY
from stocktally.schemas import VARIANT_KEY, get_ddl
from stocktally.sources.buckets import BucketedFolder
from stocktally.sources.store import Store
from stocktally.sources.tables import TableSource, create_empty_df, require_tables

KEY_SOURCE_TABLES = ["product_variants", "box_barcodes", "product_crosswalk"]
VARIANT_COLUMNS = [*VARIANT_KEY, "lot_controlled"]

_INDEX_MARKER = "product index"


def build_index(tables: TableSource, policies_df: DataFrame) -> DataFrame:
    """Return each key with its variant, ``lot_controlled``, and the variant's costs by company as ``offers``."""
    keys_df = products.build_verified_index(*map(tables.read, KEY_SOURCE_TABLES))
    return costs.with_company_cost_map(
        keys_df, costs.resolve_catalog_costs(policies_df)
    )


def refresh(store: Store, num_buckets: int | None = None) -> DataFrame:
    """Create or refresh the stored index, and return every key in the old or new version with its ``action``.

    The action is 'inserted', 'removed', 'updated' if the key's `VARIANT_COLUMNS` changed, or 'unchanged'. ``before``
    holds their previous values. ``num_buckets`` sets the number of tasks in an import's join. It defaults to the
    existing bucket count, or to the session's shuffle partitions for a new index. With the default, the two versions
    are compared bucket by bucket, without a shuffle.
    """
    store.create("product_crosswalk")
    require_tables(store, KEY_SOURCE_TABLES)
    with store.commit() as commit:
        old_folder = new_folder = _get_index_folder(store)
        num_buckets = num_buckets or (
            old_folder.buckets
            if old_folder
            else int(store.spark.conf.get("spark.sql.shuffle.partitions"))
        )
        fingerprint = _fingerprint_sources(store)
        if not old_folder or (
            old_folder.buckets,
            store.mark(_INDEX_MARKER)["sources"],
        ) != (num_buckets, fingerprint):
            path = f"product_index/all-{uuid4().hex}"
            index_df = build_index(store, _read_policies_or_empty(store)).withColumn(
                LOOKUP_KEY, products.lookup_key()
            )
            new_folder = BucketedFolder.write(
                index_df, f"{store.root}/{path}", LOOKUP_KEY, num_buckets
            )
            commit.mark(
                _INDEX_MARKER,
                {"folder": new_folder._replace(path=path), "sources": fingerprint},
            )
    new_df = new_folder.read(store.spark)
    return _diff_indexes(
        old_folder.read(store.spark) if old_folder else new_df.limit(0), new_df
    )


def read_index_if_fresh(store: Store) -> DataFrame | None:
    """Return the stored index, or None if it does not exist or the master data has changed since its last refresh."""
    metadata = store.mark(_INDEX_MARKER)
    return (
        _get_index_folder(store).read(store.spark)
        if metadata and metadata["sources"] == _fingerprint_sources(store)
        else None
    )


def _get_index_folder(store: Store) -> BucketedFolder | None:
    if metadata := store.mark(_INDEX_MARKER):
        path, *layout = metadata["folder"]
        return BucketedFolder(f"{store.root}/{path}", *layout)
    return None


def _read_policies_or_empty(store: Store) -> DataFrame:
    """Read the price policies, falling back to an empty DataFrame so that keys can be indexed before costs exist."""
    if store.has("price_policies"):
        return store.read("price_policies")
    return create_empty_df(store.spark, StructType.fromDDL(get_ddl("price_policies")))


def _fingerprint_sources(store: Store) -> str:
    """Hash the master tables' file paths. Files in the store are immutable, so the paths identify the content."""
    file_paths = [
        sorted(df.inputFiles())
        for df in [*map(store.read, KEY_SOURCE_TABLES), _read_policies_or_empty(store)]
    ]
    return sha256(repr(file_paths).encode()).hexdigest()


def _diff_indexes(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    def select_for_diff(index_df: DataFrame, alias: str) -> DataFrame:
        return index_df.select(
            LOOKUP_KEY,
            struct(*products.KEY_COLUMNS).alias(f"key_{alias}"),
            struct(*VARIANT_COLUMNS).alias(alias),
        )

    before, after = col("before"), col("after")
    action = (
        when(before.isNull(), "inserted")
        .when(after.isNull(), "removed")
        .when(before != after, "updated")
    )
    joined_df = select_for_diff(old_df, "before").join(
        select_for_diff(new_df, "after"), LOOKUP_KEY, "full"
    )
    joined_df = joined_df.withColumn("key", coalesce("key_after", "key_before"))
    return joined_df.select(
        "key.*", "after.*", action.otherwise("unchanged").alias("action"), before
    )
