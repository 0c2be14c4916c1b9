"""Streaming jobs over incoming count rows: daily metrics, deduplication and delivery sessionization.

Files can arrive weeks late and late rows must not be dropped, so none of these streams uses a watermark.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    lag,
    length,
    lit,
    pmod,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamWriter

from stocktally.functions.dates import MICROS_PER_DAY, to_utc_date
from stocktally.functions.text import cleaned, normalize_integer_string, trim_whitespace
from stocktally.operators.fields import with_lenient_values
from stocktally.operators.joins import skew_aware_join
from stocktally.schemas import FIELDS, MODES
from stocktally.sources.store import Commit, Store
from stocktally.streaming.batches import append_compacting, into_store

LATE_AFTER_DAYS = 7
MAX_COMPANY_DIGITS = 18
LANES = 4096


def daily_intake(raw_df: DataFrame, store: Store) -> DataStreamWriter:
    """Maintain ``daily_intake``: counts of rows, comma warnings, invalid dates and late rows by day and mode."""
    store.create("daily_intake")
    mode = cleaned(col("key_mode"))
    received_day = col("received_day")
    count_date = col("count_date")
    keyed_df = with_lenient_values(raw_df).withColumns(
        {
            "received_day": to_utc_date(col("received_at")),
            "key_mode": when(mode.isin(MODES), mode).otherwise("OTHER"),
        }
    )
    metrics_df = keyed_df.groupBy(received_day, "key_mode").agg(
        count("*").alias("row_count"),
        count_if("comma_warning").alias("comma_rows"),
        count_if(count_date.isNull()).alias("invalid_date_rows"),
        count_if(datediff(received_day, count_date) > LATE_AFTER_DAYS).alias(
            "late_rows"
        ),
    )
    writer = into_store(
        metrics_df,
        store,
        "daily_intake",
        lambda commit, batch_df, _: commit.replace("daily_intake", batch_df),
    )
    return writer.outputMode("complete")


def first_sightings(raw_df: DataFrame, store: Store) -> DataStreamWriter:
    """Deduplicate rows on the twelve input fields and append them to the ``first_sightings`` table.

    Deduplication runs in two stages, first on a salted key, so that a heavily duplicated row (from a stuck
    scanner, for example) does not skew a single task.
    """
    store.create("first_sightings")
    salted_df = raw_df.select(
        *FIELDS, "row_id", pmod(xxhash64("row_id"), lit(LANES)).alias("_lane")
    )
    deduplicated_df = salted_df.dropDuplicates([*FIELDS, "_lane"]).dropDuplicates(
        FIELDS
    )

    def write_batch(commit: Commit, batch_df: DataFrame, _: int) -> None:
        append_compacting(store, commit, "first_sightings", batch_df)

    return into_store(deduplicated_df, store, "first_sightings", write_batch)


def delivery_spans(raw_df: DataFrame, store: Store) -> DataStreamWriter:
    """Maintain the ``delivery_spans`` table, the input to `sessionize_deliveries`.

    Rows from the same day are under 24 hours apart, so each company's rows aggregate to one span per file and day.
    Sessions are computed on read, so a late file that merges two sessions requires no update to stored data.
    """
    store.create("delivery_spans")
    company_code = trim_whitespace(col("company_text"))
    parsed_df = raw_df.withColumn(
        "company_id",
        when(
            length(company_code) <= MAX_COMPANY_DIGITS,
            normalize_integer_string(company_code).cast("bigint"),
        ),
    )
    arrivals_df = parsed_df.dropna(subset="company_id").withColumn(
        "received_day", to_utc_date(col("received_at"))
    )

    def write_batch(commit: Commit, batch_df: DataFrame, _: int) -> None:
        spans_df = batch_df.groupBy("company_id", "received_day", "file_name").agg(
            F.min("received_at").alias("first_at"),
            F.max("received_at").alias("last_at"),
            count("*").alias("row_count"),
        )
        append_compacting(store, commit, "delivery_spans", spans_df)

    return into_store(
        arrivals_df.drop("row_id", *FIELDS), store, "delivery_spans", write_batch
    )


def sessionize_deliveries(spans_df: DataFrame) -> DataFrame:
    """Group each company's deliveries into sessions separated by gaps of more than 24 hours."""
    company_day_key = ["company_id", "received_day"]
    bound_exprs = [
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
    ]
    company_window = Window.partitionBy("company_id").orderBy("received_day")
    gap_micros = unix_micros("first_at") - unix_micros(
        lag("last_at").over(company_window)
    )
    daily_df = (
        spans_df.groupBy(*company_day_key)
        .agg(*bound_exprs)
        .withColumn("_opens", gap_micros > MICROS_PER_DAY)
    )
    sessions_df = daily_df.select(
        *company_day_key, count_if("_opens").over(company_window).alias("session")
    )
    return (
        skew_aware_join(spans_df, sessions_df, company_day_key)
        .groupBy("company_id", "session")
        .agg(
            *bound_exprs,
            F.sum("row_count").alias("row_count"),
            count_distinct("file_name").alias("files")
        )
        .drop("session")
    )
