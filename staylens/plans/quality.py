"""Data-quality views over raw listing deliveries.

They explain what the typed table does with the delivered text: which cells
fail to parse, which rows repeat, which listings were scraped twice on a day,
and how late each file landed. All are single-pass aggregations with partial
(map-side) aggregation, so a hot key never reaches one task unreduced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.functions import parsing as P
from staylens.operators.sizing import broadcast_if_small
from staylens.operators.spelling import closest_names, plain_spelling
from staylens.schemas import DELIVERY_COLUMNS, LISTING_PARSED_COLUMNS, RAW_LISTING_COLUMNS

# Hashes of repeated rows (8 bytes each) that are still sent to every task.
MAX_RECURRING = 2_000_000


def _parses(name: str, text):
    sql_type = LISTING_PARSED_COLUMNS[name]
    if sql_type == "date":
        return P.parse_date(text)
    if sql_type == "boolean":
        return P.parse_bool(text)
    if sql_type == "int":
        return P.parse_integer(text, "int")
    precision, scale = sql_type[len("decimal(") : -1].split(",")
    return P.parse_decimal(text, int(precision), int(scale))


def fact_cell_errors(raw: DataFrame) -> DataFrame:
    """Per typed column: cells that fail to parse, ``NaN`` cells, empty cells and
    the smallest failing text. One global aggregation, then one row per column."""
    aggs = []
    names = list(LISTING_PARSED_COLUMNS)
    for i, name in enumerate(names):
        text = F.col(name).cast("string")
        trimmed = P.strip_edges(text)
        empty = text.isNull() | (trimmed == "")
        nan = trimmed == "NaN"
        bad = ~empty & ~nan & _parses(name, text).isNull()
        aggs += [
            F.count(F.when(bad, F.lit(1))).alias(f"b{i}"),
            F.count(F.when(nan, F.lit(1))).alias(f"n{i}"),
            F.count(F.when(empty, F.lit(1))).alias(f"e{i}"),
            F.min(F.when(bad, text)).alias(f"x{i}"),
        ]
    totals = raw.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(name).alias("column_name"),
                F.col(f"b{i}").alias("bad_cells"),
                F.col(f"n{i}").alias("nan_cells"),
                F.col(f"e{i}").alias("null_cells"),
                F.col(f"x{i}").alias("example"),
            )
            for i, name in enumerate(names)
        ]
    )
    return totals.select(F.inline(rows))


def duplicate_fact_rows(raw: DataFrame) -> DataFrame:
    """Raw rows occurring more than once, identical in all columns (null equals null).

    Rows are counted by a hash first. Only rows whose hash recurs are then compared in
    full, so the wide rows that occur once are neither held nor shuffled.
    """
    row_hash = F.xxhash64(*RAW_LISTING_COLUMNS)
    counts = raw.groupBy(row_hash.alias("row_hash")).agg(F.count(F.lit(1)).alias("rows"))
    recurring = broadcast_if_small(counts.where("rows > 1").select("row_hash"), MAX_RECURRING)
    return (
        raw.withColumn("row_hash", row_hash)
        .join(recurring, "row_hash", "left_semi")
        .groupBy(*RAW_LISTING_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .select(
            F.col("listing_id").cast("bigint").alias("listing_id"),
            F.col("scrape_id").cast("bigint").alias("scrape_id"),
            "source_file",
            "delivered_at",
            "copies",
        )
    )


def same_day_rescrapes(raw: DataFrame) -> DataFrame:
    """Listings scraped more than once on one day, the scrape the typed table keeps,
    and whether the availability texts of those rows differ."""
    rows = raw.select(
        P.integral(raw.schema["listing_id"].dataType, F.col("listing_id")).alias("listing_id"),
        P.parse_date(F.col("scraped_date").cast("string")).alias("scraped_date"),
        P.integral(raw.schema["scrape_id"].dataType, F.col("scrape_id")).alias("scrape_id"),
        F.col("availability_30").cast("string").alias("_av"),
    ).where(F.col("scraped_date").isNotNull())
    av = F.col("_av")
    differs = (F.min(av) != F.max(av)) | (
        (F.count(av) > 0) & (F.count(av) < F.count(F.lit(1)))
    )
    return (
        rows.groupBy("listing_id", "scraped_date")
        .agg(
            F.count_distinct("scrape_id").alias("scrape_ids"),
            F.max("scrape_id").alias("kept_scrape_id"),
            F.coalesce(differs, F.lit(False)).alias("availability_differs"),
        )
        .where(F.col("scrape_ids") >= 2)
    )


def delivery_lag(raw: DataFrame) -> DataFrame:
    """Per delivery: rows, dated rows, scrape-date range and days until it landed."""
    parsed = P.parse_date(F.col("scraped_date").cast("string"))
    delivered_day = F.date_from_unix_date(
        F.floor(F.unix_seconds(F.col("delivered_at")) / 86400).cast("int")
    )
    per_delivery = raw.groupBy(*DELIVERY_COLUMNS).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(parsed).alias("dated_rows"),
        F.min(parsed).alias("min_scraped_date"),
        F.max(parsed).alias("max_scraped_date"),
        F.max(delivered_day).alias("_delivered_day"),
    )
    return per_delivery.select(
        *DELIVERY_COLUMNS,
        "rows",
        "dated_rows",
        "min_scraped_date",
        "max_scraped_date",
        F.datediff("_delivered_day", "max_scraped_date").cast("int").alias("lag_days"),
    )


def delivery_status(landed: DataFrame, registry: DataFrame) -> DataFrame:
    """Each landed or registered delivery: rows, load status, commit time and
    whether the same file name landed earlier.

    ``pending``: not in the registry; ``loaded_not_archived``: committed but
    the run stopped before the file was moved away; ``loaded``: otherwise.
    """
    deliveries = landed.groupBy(*DELIVERY_COLUMNS).agg(F.count(F.lit(1)).alias("_rows"))
    loaded = registry.select(
        F.col("file_name").alias("source_file"), "delivered_at", "committed_at", "archived_at"
    ).dropDuplicates(DELIVERY_COLUMNS)
    both = deliveries.join(
        loaded.withColumn("_loaded", F.lit(True)), DELIVERY_COLUMNS, "full"
    )
    status = (
        F.when(F.col("_loaded").isNull(), F.lit("pending"))
        .when(F.col("archived_at").isNull(), F.lit("loaded_not_archived"))
        .otherwise(F.lit("loaded"))
    )
    first_landing = F.min("delivered_at").over(Window.partitionBy("source_file"))
    return both.select(
        *DELIVERY_COLUMNS,
        F.coalesce(F.col("_rows"), F.lit(0)).cast("bigint").alias("rows"),
        status.alias("status"),
        "committed_at",
        (first_landing < F.col("delivered_at")).alias("redelivery"),
    )


def neighbourhood_spelling_suggestions(
    unmapped: DataFrame, suburbs: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Suburb names closest to the neighbourhoods that match none, with the rows they'd recover.

    ``unmapped`` is the table of unmapped neighbourhoods. Names are compared in plain
    spelling; all suburbs at the smallest distance of at most ``max_distance`` edits are
    listed, or a null if there is none.
    """
    lost = unmapped.where("reason = 'no_suburb'").select(
        "listing_neighbourhood", "fact_rows", plain_spelling("listing_neighbourhood").alias("name")
    )
    known = suburbs.select(plain_spelling("suburb_name").alias("known"))
    return lost.join(closest_names(lost.select("name"), known, max_distance), "name", "left").select(
        "listing_neighbourhood", F.col("known").alias("suggested_suburb"), "distance", "fact_rows"
    )
