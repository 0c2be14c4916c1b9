"""Initialize a store for its first import and manage the id counters that persist across runs."""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, when

from stocktally.operators.joins import union_all
from stocktally.operators.numbering import greatest
from stocktally.sources.store import Commit, Store
from stocktally.sources.tables import create_inline_df

CROSSWALK_TABLES = ["product_crosswalk", "party_crosswalk"]
SHEET_COUNTER = "last sheet id drawn"


class Counter(NamedTuple):
    next_value: int
    increment: int

    def after(self, num_allocated: int) -> "Counter":
        return Counter(self.next_value + num_allocated * self.increment, self.increment)


STANDARD_COUNTERS = {
    "advance_id": Counter(1, 1),
    "payable_id": Counter(1, 1),
    "receivable_id": Counter(1, 1),
    "conversion_sheet_id": Counter(-1, -1),
}


def read_counters(store: Store) -> dict[str, Counter]:
    """Return the store's counters by name. Safe to collect: their number depends on the jobs, not on data volume."""
    rows = store.read("id_counters").collect() if store.has("id_counters") else []
    return {
        row["counter"]: Counter(row["next_value"], row["increment"]) for row in rows
    }


def write_counters(store: Store, commit: Commit, counters: dict[str, Counter]) -> None:
    rows = [
        {"counter": name, **counter._asdict()} for name, counter in counters.items()
    ]
    commit.replace("id_counters", create_inline_df(store.spark, "id_counters", rows))


def last_sheet_id(store: Store, recorded_parts: Iterable[str] = ()) -> int:
    """Return the highest sheet id in the count table or allocated by any run, even if its rows were since deleted.

    ``recorded_parts`` lists the table parts already covered by `advance_sheet_counter`, which are not scanned.
    """
    max_stored_id = 0
    if store.has("stock_counts"):
        max_stored_id = greatest(
            store.read(
                "stock_counts", set(store.parts("stock_counts")) - set(recorded_parts)
            ),
            "sheet_id",
        )
    return max(max_stored_id, store.mark(SHEET_COUNTER, max_stored_id))


def advance_sheet_counter(
    store: Store, commit: Commit, last_allocated_id: int | None
) -> None:
    """Advance the persisted high-water mark to the last sheet id that a run allocated, if any."""
    commit.mark(
        SHEET_COUNTER, max(store.mark(SHEET_COUNTER, 0), last_allocated_id or 0)
    )


def prepare(store: Store) -> DataFrame:
    """Create missing crosswalks and counters, keep existing ones, and truncate the count table.

    Returns one row per table and counter with the action taken and its resulting state.
    """
    table_names = ["stock_counts", *CROSSWALK_TABLES]
    existing_tables = {
        name: store.read(name) for name in table_names if store.has(name)
    }
    with store.commit() as commit:
        counters = read_counters(store)
        if not counters.keys() >= STANDARD_COUNTERS.keys():
            write_counters(store, commit, STANDARD_COUNTERS | counters)
        for name in CROSSWALK_TABLES:
            commit.create(name)
        commit.empty("stock_counts")

    def summarize_table(name: str) -> DataFrame:
        action = (
            "created"
            if name not in existing_tables
            else "kept" if name in CROSSWALK_TABLES else "emptied"
        )
        rows_before = (
            existing_tables[name].agg(count("*")).scalar()
            if name in existing_tables
            else lit(None)
        )
        return store.read(name).agg(
            lit(name).alias("object_name"),
            lit(action).alias("action"),
            rows_before.cast("bigint").alias("rows_before"),
            count("*").alias("rows_after"),
        )

    name = col("counter")
    standard_counters_df = store.read("id_counters").filter(
        name.isin(*STANDARD_COUNTERS)
    )
    action = when(name.isin(list(counters)), "kept").otherwise("created")
    counter_summary_df = standard_counters_df.select(
        name.alias("object_name"), action.alias("action"), "next_value", "increment"
    )
    return union_all([*map(summarize_table, table_names), counter_summary_df])
