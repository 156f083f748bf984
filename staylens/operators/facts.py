"""Typed listing facts: parse raw listing rows and keep one row per listing and date.

A listing may be scraped twice on one day, a file may repeat rows, and a file
may be delivered again later. The typed table keeps, per (listing_id,
scraped_date), the row with the highest scrape_id, then the latest
delivered_at, then the greatest source_file. Rows without a parseable date and
rows that lose are not dropped silently: :func:`fact_quarantine` lists them
with the reason.

The typed table is one aggregation: the greatest row per (listing_id,
scraped_date) in order of precedence. Rows are first dealt out by listing, as they
are read: no task sorts or holds its share of the input, only one partition of the
shuffle. The quarantine has a pass of its own over the few columns that it needs: it
counts copies and ranks the distinct rows that remain.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.functions import parsing as P
from staylens.operators.sizing import broadcast_if_small
from staylens.schemas import (
    DELIVERY_COLUMNS,
    LISTING_COLUMNS,
    LISTING_PARSED_COLUMNS,
    LISTING_TEXT_COLUMNS,
)

_KEYS = ["listing_id", "scraped_date"]
# Which row of a (listing_id, scraped_date) wins: highest scrape id, then the
# latest delivery, then the greatest file name.
_PRECEDENCE = ["scrape_id", "delivered_at", "source_file"]
# Rows still tied should be copies; if they are not, the remaining typed
# values decide (descending, nulls last), so the choice never depends on
# partitioning or task order.
_TIE_BREAK = [c for c in LISTING_COLUMNS if c not in ("listing_id", "scraped_date", "scrape_id")]
# Last resort for rows equal once typed: the scrape date as delivered.
_TEXT_TIE_BREAK = ["scraped_date_text"]
_RANK = "_scrape_rank"
_TOP_SCRAPE = "_top_scrape_id"
_COPIES = "_copies"


def _parsed(name: str, sql_type: str, col: Column) -> Column:
    if sql_type == "date":
        return P.parse_date(col)
    if sql_type == "boolean":
        return P.parse_bool(col)
    if sql_type == "int":
        return P.parse_integer(col, "int")
    precision, scale = sql_type[len("decimal(") : -1].split(",")
    return P.parse_decimal(col, int(precision), int(scale))


def typed_listing_rows(raw: DataFrame) -> DataFrame:
    """Every raw listing row with its 22 columns typed, plus the delivery identity.

    Ids may arrive as integers (Parquet) or text (CSV). The raw scrape date
    text is kept as ``scraped_date_text`` for the quarantine.
    """
    types = {f.name: f.dataType for f in raw.schema.fields}
    cols = []
    for name in LISTING_COLUMNS:
        src = F.col(name)
        if name in ("listing_id", "scrape_id", "host_id"):
            cols.append(P.integral(types[name], src, "bigint").alias(name))
        elif name in LISTING_TEXT_COLUMNS:
            cols.append(P.empty_to_null(src.cast("string")).alias(name))
        else:
            sql_type = LISTING_PARSED_COLUMNS[name]
            cols.append(_parsed(name, sql_type, src.cast("string")).alias(name))
    cols += [
        F.col("source_file"),
        F.col("delivered_at"),
        F.col("scraped_date").cast("string").alias("scraped_date_text"),
    ]
    return raw.select(*cols)


def _rank_by_key(typed: DataFrame) -> DataFrame:
    """Rank each dated row among the rows of its (listing_id, scraped_date)."""
    order = Window.partitionBy(*_KEYS).orderBy(
        *[F.col(c).desc_nulls_last() for c in [*_PRECEDENCE, "_values", *_TEXT_TIE_BREAK]]
    )
    whole = Window.partitionBy(*_KEYS)
    dated = F.col("scraped_date").isNotNull()
    return typed.withColumn(_RANK, F.when(dated, F.row_number().over(order))).withColumn(
        _TOP_SCRAPE, F.when(dated, F.max("scrape_id").over(whole))
    )


def _mixed_spellings(rows: DataFrame) -> DataFrame:
    """Deliveries that spell a scrape date in more than one way, with that date."""
    spelled = rows.select(*DELIVERY_COLUMNS, "scraped_date_text").distinct()
    dated = spelled.withColumn("scraped_date", P.parse_date(F.col("scraped_date_text")))
    per_date = dated.groupBy(*DELIVERY_COLUMNS, "scraped_date").agg(F.count(F.lit(1)).alias("spellings"))
    return per_date.where("scraped_date IS NOT NULL AND spellings > 1").drop("spellings")


def _distinct_rows(typed: DataFrame) -> DataFrame:
    """Scrapes with copies collapsed, and ``_copies`` counting them.

    Only the few columns that the quarantine needs are dealt out, by listing. A large
    group of copies is counted as it is read, and never held or ranked.

    Scrapes of one delivery that tie differ for the quarantine only in how their date
    is spelled. Only where a delivery mixes spellings do the other columns
    (``_values``) tell which of them the typed table keeps.
    """
    mixed = broadcast_if_small(_mixed_spellings(typed)).withColumn("_mixed", F.lit(True))
    on = [*DELIVERY_COLUMNS, "scraped_date"]
    rows = typed.join(mixed, on, "left").withColumn("_values", F.when(F.col("_mixed"), F.struct(*_TIE_BREAK)))
    keys = [*_KEYS, *_PRECEDENCE, *_TEXT_TIE_BREAK, "_values"]
    # These rows shrink so much in a shuffle that partitions merged by size would hold too many.
    count = int(typed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = rows.select(*keys).repartition(count, "listing_id")
    return dealt.groupBy(*keys).agg(F.count(F.lit(1)).alias(_COPIES))


def replicate(df: DataFrame, count_col: str, chunk: int = 65536) -> DataFrame:
    """Each row repeated ``count_col`` times, the repeats spread across tasks.

    Rows first split into chunks of at most ``chunk`` repeats; the chunk rows
    are redistributed by a hash of the row and its chunk number and only then
    expanded, so a row repeated a billion times is generated by many tasks,
    never by one.
    """
    n = F.col(count_col)
    chunks = df.withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((n - 1) / chunk).cast("long")))
    ).withColumn("_size", F.least(F.lit(chunk).cast("long"), n - F.col("_chunk") * chunk))
    spread = chunks.repartition(*[F.col(c) for c in df.columns if c != count_col], F.col("_chunk"))
    return spread.withColumn(
        "_repeat", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_size")))
    ).drop("_chunk", "_size", "_repeat", count_col)


def keep_latest(typed: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per (listing_id, scraped_date) of typed rows, by the same
    precedence as :func:`silver_facts`; rows without a date are dropped.

    Merging new typed rows into a stored typed table is ``keep_latest`` over
    both, which is why replaying the same rows changes nothing. The result is
    partitioned by listing, so work per listing needs no further shuffle.

    ``columns`` names the columns wanted beside the listing and the date (all by
    default). Rows are compared column by column, so what stands behind the last wanted
    column cannot change it, and is neither parsed nor shuffled.
    """
    order = [c for c in _PRECEDENCE + _TIE_BREAK + _TEXT_TIE_BREAK if c in typed.columns]
    kept = [*LISTING_COLUMNS, *DELIVERY_COLUMNS]
    if columns is not None:
        kept = [c for c in kept if c in _KEYS or c in columns]
        order = order[: max((order.index(c) for c in kept if c in order), default=0) + 1]
    latest = (
        typed.where(F.col("scraped_date").isNotNull())
        .repartition("listing_id")
        .groupBy(*_KEYS)
        .agg(F.max(F.struct(*order)).alias("latest"))
    )
    return latest.select(*_KEYS, "latest.*").select(*kept)


def ranked_rows(raw: DataFrame) -> DataFrame:
    """Distinct scrapes with their copy counts, dated ones ranked within their
    (listing_id, scraped_date)."""
    return _rank_by_key(_distinct_rows(typed_listing_rows(raw)))


def silver_facts(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One typed row per (listing_id, scraped_date), the latest scrape winning.

    ``columns`` limits the result as in :func:`keep_latest`; the rows are the same.
    """
    return keep_latest(typed_listing_rows(raw), columns)


def fact_quarantine(raw: DataFrame) -> DataFrame:
    """Raw rows that :func:`silver_facts` leaves out, with the reason.

    ``bad_date``: no parseable scrape date. ``superseded``: a row of the same
    listing and date has a higher scrape_id. ``duplicate``: same scrape_id, and
    a copy or a later delivery of it was kept. Quarantined rows plus typed rows
    account for every raw row exactly once.

    Computed on distinct rows with their copy counts: the winning row's copies
    but one, and every copy of the other rows, are regenerated with
    :func:`replicate`, so the result does not depend on row order and a huge
    group of copies is spread over many tasks.
    """
    ranked = ranked_rows(raw)
    left_out = (
        F.when(F.col("scraped_date").isNull(), F.col(_COPIES))
        .when(F.col(_RANK) == 1, F.col(_COPIES) - 1)
        .otherwise(F.col(_COPIES))
    )
    reason = (
        F.when(F.col("scraped_date").isNull(), F.lit("bad_date"))
        .when(F.col("scrape_id") < F.col(_TOP_SCRAPE), F.lit("superseded"))
        .otherwise(F.lit("duplicate"))
    )
    rows = ranked.select(
        "listing_id",
        "scrape_id",
        "scraped_date_text",
        "source_file",
        "delivered_at",
        reason.alias("reason"),
        left_out.alias("_left_out"),
    ).where(F.col("_left_out") > 0)
    return replicate(rows, "_left_out")
