"""Runnable jobs: one function per query, each taking ``(spark, tables_dir)``.

``tables_dir`` holds the input tables as Parquet (``listing_scrapes``,
``archived_files``, ``lga_codes``, ``lga_suburbs``, ``census_g01``,
``census_g02``). Each job reads what it needs, builds the typed tables it
depends on, and returns a lazy DataFrame; jobs whose purpose is to store a
table write it under the session's shared folder (``spark.checkpoint.dir``)
and return the stored table.

Jobs over typed tables also accept ``typed=``: pass
``Typed.from_warehouse(warehouse)`` to run a report over the typed tables a
warehouse refresh already stored, instead of deriving them from raw rows.
"""

from __future__ import annotations

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.operators import areas as A
from staylens.operators import dimensions as D
from staylens.operators import facts as FX
from staylens.operators import history as H
from staylens.plans import activity as AC
from staylens.plans import marts as MT
from staylens.plans import pricing as PR
from staylens.plans import quality as Q
from staylens.plans import reports as R
from staylens.plans import revenue as RV
from staylens.plans import trends as TR
from staylens.plans import warehouse as W
from staylens.functions import measures as M
from staylens.operators import upsert as UP
from staylens.schemas import TRACKED_COLUMNS
from staylens.sources import landing as L
from staylens.sources.tables import Inputs

# Fact columns that reports read.
_REVENUE = ["price", "has_availability", "availability_30"]
_AREA_REVENUE = ["listing_neighbourhood", *_REVENUE]
_HOST_REVENUE = ["host_id", *_AREA_REVENUE]
_TYPE_REVENUE = ["property_type", "room_type", *_AREA_REVENUE]
_SIZE_REVENUE = ["accommodates", *_TYPE_REVENUE]
_HISTORY_REVENUE = [*TRACKED_COLUMNS, *_REVENUE]


class Typed:
    """Typed tables derived from one input folder, built lazily and shared.

    ``columns`` names the fact columns that the job reads beside the listing and the
    date; the others are then neither parsed, shuffled nor stored. Default: all.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, columns: list[str] | None = None):
        self.inputs = Inputs(spark, tables_dir)
        self.columns = columns

    @classmethod
    def from_warehouse(cls, warehouse: W.Warehouse, run_id: str | None = None) -> "Typed":
        """Typed tables read from a committed warehouse run instead of computed
        from raw rows: how reports run once ``refresh_warehouse`` has built them."""
        typed = cls.__new__(cls)
        typed.inputs = None
        def read(name: str) -> DataFrame:
            return warehouse.read_derived(name, run_id)

        typed.__dict__.update(
            facts=read("silver_facts").drop("scrape_month"),
            history=read("listing_snapshot"),
            codes=read("silver_lga_codes"),
            suburbs=read("silver_lga_suburbs"),
            g01=read("silver_census_g01"),
            g02=read("silver_census_g02"),
        )
        return typed

    @cached_property
    def facts(self) -> DataFrame:
        """Typed facts, stored once per job: most reports read them in several
        branches, and a stored table gives each branch a pruned scan."""
        return W.materialize(FX.silver_facts(self.inputs.listing_scrapes, self.columns), "silver_facts")

    @cached_property
    def history(self) -> DataFrame:
        return H.listing_snapshot(self.facts)

    @cached_property
    def codes(self) -> DataFrame:
        return D.silver_lga_codes(self.inputs.lga_codes)

    @cached_property
    def suburbs(self) -> DataFrame:
        return D.silver_lga_suburbs(self.inputs.lga_suburbs)

    @cached_property
    def g01(self) -> DataFrame:
        return D.silver_census_g01(self.inputs.census_g01)

    @cached_property
    def g02(self) -> DataFrame:
        return D.silver_census_g02(self.inputs.census_g02)

    @cached_property
    def lookup(self) -> DataFrame:
        return A.area_lookup(self.suburbs, self.codes)

    @cached_property
    def profile(self) -> DataFrame:
        return D.census_profile(self.g01, self.g02)

    @cached_property
    def lga_revenue(self) -> DataFrame:
        return RV.lga_revenue(self.facts, self.history, self.lookup)

    @cached_property
    def lga_revenue_intended(self) -> DataFrame:
        return RV.lga_revenue_intended(self.facts, self.lookup)

    @cached_property
    def cover_by_host_intended(self) -> DataFrame:
        return R.mortgage_cover_by_host_intended(self.facts, self.lookup, self.g02)


# --- typed tables and history ------------------------------------------------


def silver_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed listing facts, stored partitioned by scrape month, with the
    quarantine of left-out rows stored beside them."""
    raw = Inputs(spark, tables_dir).listing_scrapes
    wh = W.Warehouse.in_shared_dir(spark)
    stored = wh.write_derived(
        FX.silver_facts(raw).withColumn("scrape_month", M.scrape_month()),
        "silver_facts",
        ["scrape_month"],
    )
    wh.write_derived(FX.fact_quarantine(raw), "fact_quarantine")
    return stored.drop("scrape_month")


def fact_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw listing rows the typed table leaves out, with the reason, stored."""
    raw = Inputs(spark, tables_dir).listing_scrapes
    wh = W.Warehouse.in_shared_dir(spark)
    return wh.write_derived(FX.fact_quarantine(raw), "fact_quarantine")


def fact_cell_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per typed column: cells that fail to parse, NaN cells, empty cells and an example."""
    return Q.fact_cell_errors(Inputs(spark, tables_dir).listing_scrapes)


def listing_snapshot(
    spark: SparkSession, tables_dir: str, typed: "Typed | None" = None
) -> DataFrame:
    """The versioned listing history, stored."""
    t = typed or Typed(spark, tables_dir, TRACKED_COLUMNS)
    wh = W.Warehouse.in_shared_dir(spark)
    return wh.write_derived(t.history, "listing_snapshot")


def listing_asof_snapshot(
    spark: SparkSession, tables_dir: str, typed: "Typed | None" = None
) -> DataFrame:
    """Each typed scrape with the listing-history version valid on its date."""
    t = typed or Typed(spark, tables_dir, ["scrape_id", *TRACKED_COLUMNS])
    return H.attach_valid_version(t.facts, t.history)


def current_listing_attributes(
    spark: SparkSession, tables_dir: str, typed: "Typed | None" = None
) -> DataFrame:
    """Each listing's current host, neighbourhood and types, with its last scrape date."""
    t = typed or Typed(spark, tables_dir, TRACKED_COLUMNS)
    return H.current_listing_attributes(t.history, t.facts)


def listing_attributes_as_of(
    spark: SparkSession,
    tables_dir: str,
    as_of: date | str = "2021-01-01",
    typed: "Typed | None" = None,
) -> DataFrame:
    """Each listing's history version valid on ``as_of``."""
    return H.attributes_as_of((typed or Typed(spark, tables_dir, TRACKED_COLUMNS)).history, as_of)


def listing_attribute_changes(
    spark: SparkSession, tables_dir: str, typed: "Typed | None" = None
) -> DataFrame:
    """Change log of listing hosts, neighbourhoods and types."""
    return H.listing_attribute_changes((typed or Typed(spark, tables_dir, TRACKED_COLUMNS)).history)


def silver_lga_codes(
    spark: SparkSession, tables_dir: str, typed: "Typed | None" = None
) -> DataFrame:
    """Typed area codes and trimmed names."""
    return (typed or Typed(spark, tables_dir)).codes


def silver_lga_suburbs(
    spark: SparkSession, tables_dir: str, typed: "Typed | None" = None
) -> DataFrame:
    """Cleaned suburb-to-area map."""
    return (typed or Typed(spark, tables_dir)).suburbs


def silver_census_g01(
    spark: SparkSession, tables_dir: str, typed: "Typed | None" = None
) -> DataFrame:
    """Typed census person counts per area code."""
    return (typed or Typed(spark, tables_dir)).g01


def silver_census_g02(
    spark: SparkSession, tables_dir: str, typed: "Typed | None" = None
) -> DataFrame:
    """Typed census medians per area code."""
    return (typed or Typed(spark, tables_dir)).g02


def census_profile(
    spark: SparkSession, tables_dir: str, typed: "Typed | None" = None
) -> DataFrame:
    """Age bands, household size, median age and household income per census area."""
    return (typed or Typed(spark, tables_dir)).profile


def lga_annual_mortgage(
    spark: SparkSession, tables_dir: str, typed: "Typed | None" = None
) -> DataFrame:
    """Monthly and annual median mortgage repayment per area."""
    t = typed or Typed(spark, tables_dir)
    return D.lga_annual_mortgage(t.g02, t.codes)


def census_code_coverage(
    spark: SparkSession, tables_dir: str, typed: "Typed | None" = None
) -> DataFrame:
    """Area codes missing from the code table or either census table."""
    t = typed or Typed(spark, tables_dir)
    return D.census_code_coverage(t.codes, t.g01, t.g02)


# --- area attribution checks -------------------------------------------------


def neighbourhood_lga_map(
    spark: SparkSession, tables_dir: str, typed: "Typed | None" = None
) -> DataFrame:
    """Each neighbourhood spelling in the facts with the area codes it resolves to."""
    t = typed or Typed(spark, tables_dir, ["listing_neighbourhood"])
    return A.neighbourhood_lga_map(t.facts, t.lookup, t.codes)


def unmapped_neighbourhoods(
    spark: SparkSession, tables_dir: str, typed: "Typed | None" = None
) -> DataFrame:
    """Neighbourhood spellings that resolve to no area, why, and the rows they lose."""
    t = typed or Typed(spark, tables_dir, ["listing_neighbourhood"])
    return A.unmapped_neighbourhoods(t.facts, t.suburbs, t.lookup)


def ambiguous_suburbs(
    spark: SparkSession, tables_dir: str, typed: "Typed | None" = None
) -> DataFrame:
    """Suburb names the map assigns to two or more areas, with those areas."""
    return A.ambiguous_suburbs((typed or Typed(spark, tables_dir)).suburbs)


# --- revenue -----------------------------------------------------------------


def lga_revenue(
    spark: SparkSession, tables_dir: str, typed: "Typed | None" = None
) -> DataFrame:
    """Revenue and revenue per active listing per area, as the original reports join."""
    return (typed or Typed(spark, tables_dir, _HISTORY_REVENUE)).lga_revenue


def lga_revenue_intended(
    spark: SparkSession, tables_dir: str, typed: "Typed | None" = None
) -> DataFrame:
    """Revenue and revenue per active listing per area, each scrape counted once."""
    return (typed or Typed(spark, tables_dir, _AREA_REVENUE)).lga_revenue_intended


def lga_revenue_rank(
    spark: SparkSession, tables_dir: str, typed: "Typed | None" = None
) -> DataFrame:
    """Areas ranked by revenue per active listing, ties sharing a rank."""
    t = typed or Typed(spark, tables_dir, _AREA_REVENUE)
    return RV.lga_revenue_rank(t.lga_revenue_intended, t.codes)


def lga_revenue_demographics(
    spark: SparkSession, tables_dir: str, typed: "Typed | None" = None
) -> DataFrame:
    """Area revenue beside population, age, income, household size and mortgage."""
    t = typed or Typed(spark, tables_dir, _AREA_REVENUE)
    return RV.lga_revenue_demographics(t.lga_revenue_intended, t.codes, t.g01, t.g02)


def neighbourhood_revenue(
    spark: SparkSession, tables_dir: str, typed: "Typed | None" = None
) -> DataFrame:
    """Revenue and revenue per active listing per listing neighbourhood."""
    return RV.neighbourhood_revenue((typed or Typed(spark, tables_dir, _AREA_REVENUE)).facts)


def neighbourhood_revenue_by_host(
    spark: SparkSession, tables_dir: str, typed: "Typed | None" = None
) -> DataFrame:
    """Revenue per neighbourhood crediting each host's revenue to all its neighbourhoods."""
    t = typed or Typed(spark, tables_dir, _HISTORY_REVENUE)
    return RV.neighbourhood_revenue_by_host(t.facts, t.history)


def lga_month_revenue(
    spark: SparkSession, tables_dir: str, typed: "Typed | None" = None
) -> DataFrame:
    """Monthly distinct listings, stays and revenue per area."""
    t = typed or Typed(spark, tables_dir, _AREA_REVENUE)
    return RV.lga_month_revenue(t.facts, t.lookup)


def approx_listings_by_lga_month(
    spark: SparkSession, tables_dir: str, typed: "Typed | None" = None
) -> DataFrame:
    """Estimated distinct listings and hosts per area and month, with exact row counts."""
    t = typed or Typed(spark, tables_dir, ["host_id", "listing_neighbourhood"])
    return RV.approx_listings_by_lga_month(t.facts, t.lookup)


def listing_month_revenue(
    spark: SparkSession, tables_dir: str, typed: "Typed | None" = None
) -> DataFrame:
    """Per listing and month: scrapes, latest host, stays and revenue."""
    return RV.listing_month_revenue((typed or Typed(spark, tables_dir, ["host_id", *_REVENUE])).facts)


def lga_listing_type_revenue(
    spark: SparkSession, tables_dir: str, typed: "Typed | None" = None
) -> DataFrame:
    """Stays and revenue per area, property type and room type."""
    t = typed or Typed(spark, tables_dir, _TYPE_REVENUE)
    return RV.lga_listing_type_revenue(t.facts, t.lookup)


def host_portfolio(
    spark: SparkSession, tables_dir: str, typed: "Typed | None" = None
) -> DataFrame:
    """Per host: listings, areas, activity span, active rows and revenue."""
    t = typed or Typed(spark, tables_dir, _HOST_REVENUE)
    return RV.host_portfolio(t.facts, t.lookup)


def top_hosts_by_revenue(
    spark: SparkSession, tables_dir: str, typed: "Typed | None" = None
) -> DataFrame:
    """The ten hosts with the highest estimated revenue."""
    t = typed or Typed(spark, tables_dir, _HOST_REVENUE)
    return RV.top_hosts_by_revenue(RV.host_portfolio(t.facts, t.lookup))


# --- reports -----------------------------------------------------------------


def top_lga_demographics(
    spark: SparkSession, tables_dir: str, typed: "Typed | None" = None
) -> DataFrame:
    """Census profile of the three top-ranked areas, ranked by money text as the original
    report does."""
    t = typed or Typed(spark, tables_dir, _HISTORY_REVENUE)
    return R.lga_demographics_by_text(t.lga_revenue, t.profile, highest=True)


def bottom_lga_demographics(
    spark: SparkSession, tables_dir: str, typed: "Typed | None" = None
) -> DataFrame:
    """Census profile of the three lowest-ranked areas, ranked by money text as the original
    report does."""
    t = typed or Typed(spark, tables_dir, _HISTORY_REVENUE)
    return R.lga_demographics_by_text(t.lga_revenue, t.profile, highest=False)


def top_lga_demographics_intended(
    spark: SparkSession, tables_dir: str, typed: "Typed | None" = None
) -> DataFrame:
    """Census profile of the three areas earning most per active listing."""
    t = typed or Typed(spark, tables_dir, _AREA_REVENUE)
    return R.lga_demographics_by_value(t.lga_revenue_intended, t.profile, highest=True)


def bottom_lga_demographics_intended(
    spark: SparkSession, tables_dir: str, typed: "Typed | None" = None
) -> DataFrame:
    """Census profile of the three areas earning least per active listing."""
    t = typed or Typed(spark, tables_dir, _AREA_REVENUE)
    return R.lga_demographics_by_value(t.lga_revenue_intended, t.profile, highest=False)


def lga_revenue_vs_age(
    spark: SparkSession, tables_dir: str, typed: "Typed | None" = None
) -> DataFrame:
    """Revenue per active listing per suburb-map area name beside median age, as the original
    report computes it."""
    t = typed or Typed(spark, tables_dir, _HISTORY_REVENUE)
    return R.lga_revenue_vs_age(t.facts, t.history, t.suburbs, t.codes, t.g02)


def lga_revenue_vs_age_intended(
    spark: SparkSession, tables_dir: str, typed: "Typed | None" = None
) -> DataFrame:
    """Revenue per active listing per area beside its median age."""
    t = typed or Typed(spark, tables_dir, _AREA_REVENUE)
    return R.lga_revenue_vs_age_intended(t.lga_revenue_intended, t.codes, t.g02)


def best_listing_type(
    spark: SparkSession, tables_dir: str, typed: "Typed | None" = None
) -> DataFrame:
    """Most-booked listing type and size in the top five neighbourhoods, as the original report
    ranks and pairs them."""
    t = typed or Typed(spark, tables_dir, ["accommodates", *_HISTORY_REVENUE])
    return R.best_listing_type(t.facts, t.history)


def best_listing_type_intended(
    spark: SparkSession, tables_dir: str, typed: "Typed | None" = None
) -> DataFrame:
    """Most-booked listing type and size in the five neighbourhoods earning most per active
    listing."""
    return R.best_listing_type_intended((typed or Typed(spark, tables_dir, _SIZE_REVENUE)).facts)


def best_listing_type_all_neighbourhoods(
    spark: SparkSession, tables_dir: str, typed: "Typed | None" = None
) -> DataFrame:
    """Most-booked listing type and size in every neighbourhood, beside its revenue per active
    listing."""
    return R.best_listing_type_all_neighbourhoods((typed or Typed(spark, tables_dir, _SIZE_REVENUE)).facts)


def host_concentration(
    spark: SparkSession, tables_dir: str, typed: "Typed | None" = None
) -> DataFrame:
    """Single-area against multi-area hosts and their listings, as the original report pairs
    them."""
    t = typed or Typed(spark, tables_dir, TRACKED_COLUMNS)
    return R.host_concentration(t.facts, t.history, t.lookup)


def host_lga_spread(
    spark: SparkSession, tables_dir: str, typed: "Typed | None" = None
) -> DataFrame:
    """Per host: areas, listings across them, and whether it is a single-area host."""
    t = typed or Typed(spark, tables_dir, ["host_id", "listing_neighbourhood"])
    return R.host_lga_spread(t.facts, t.lookup)


def host_concentration_intended(
    spark: SparkSession, tables_dir: str, typed: "Typed | None" = None
) -> DataFrame:
    """Single-area against multi-area hosts, each scrape attributed by its own neighbourhood."""
    t = typed or Typed(spark, tables_dir, ["host_id", "listing_neighbourhood"])
    return R.host_concentration_intended(R.host_lga_spread(t.facts, t.lookup))


def mortgage_cover_by_host(
    spark: SparkSession, tables_dir: str, typed: "Typed | None" = None
) -> DataFrame:
    """Whether once-joined listings' revenue covers a year of the area's median mortgage, as
    the original report counts."""
    t = typed or Typed(spark, tables_dir, _HISTORY_REVENUE)
    return R.mortgage_cover_by_host(t.facts, t.history, t.lookup, t.g02)


def top_mortgage_cover_lga(
    spark: SparkSession, tables_dir: str, typed: "Typed | None" = None
) -> DataFrame:
    """The area whose coverage text ranks first, as the original report ranks it."""
    t = typed or Typed(spark, tables_dir, _HISTORY_REVENUE)
    return R.top_mortgage_cover_lga(t.facts, t.history, t.lookup, t.g02)


def mortgage_cover_by_host_intended(
    spark: SparkSession, tables_dir: str, typed: "Typed | None" = None
) -> DataFrame:
    """Whether single-listing hosts' twelve-month revenue covers the area's annual median
    mortgage."""
    return (typed or Typed(spark, tables_dir, _HOST_REVENUE)).cover_by_host_intended


def mortgage_cover_by_lga(
    spark: SparkSession, tables_dir: str, typed: "Typed | None" = None
) -> DataFrame:
    """Per area: single-listing hosts, how many cover the mortgage, and the share."""
    return R.mortgage_cover_by_lga((typed or Typed(spark, tables_dir, _HOST_REVENUE)).cover_by_host_intended)


def top_mortgage_cover_lga_intended(
    spark: SparkSession, tables_dir: str, typed: "Typed | None" = None
) -> DataFrame:
    """The area with the highest share of single-listing hosts covering the mortgage."""
    t = typed or Typed(spark, tables_dir, _HOST_REVENUE)
    return R.top_mortgage_cover_lga_intended(t.cover_by_host_intended)


# --- marts -------------------------------------------------------------------


def _stored_mart(
    spark: SparkSession, tables_dir: str, mart: str, typed: "Typed | None" = None
) -> DataFrame:
    facts = (typed or Typed(spark, tables_dir)).facts
    wh = W.Warehouse.in_shared_dir(spark)
    return wh.write_derived(MT.monthly_mart(facts, MT.MARTS[mart]), mart)


def dm_listing_neighbourhood(
    spark: SparkSession, tables_dir: str, typed: "Typed | None" = None
) -> DataFrame:
    """Monthly mart per listing neighbourhood, stored."""
    return _stored_mart(spark, tables_dir, "dm_listing_neighbourhood", typed)


def dm_property_type(
    spark: SparkSession, tables_dir: str, typed: "Typed | None" = None
) -> DataFrame:
    """Monthly mart per property type, stored."""
    return _stored_mart(spark, tables_dir, "dm_property_type", typed)


def dm_host_neighbourhood(
    spark: SparkSession, tables_dir: str, typed: "Typed | None" = None
) -> DataFrame:
    """Monthly mart per host neighbourhood, stored."""
    return _stored_mart(spark, tables_dir, "dm_host_neighbourhood", typed)


def dm_listing_neighbourhood_approx(
    spark: SparkSession, tables_dir: str, typed: "Typed | None" = None
) -> DataFrame:
    """Monthly listing-neighbourhood mart with estimated distinct counts."""
    facts = (typed or Typed(spark, tables_dir)).facts
    return MT.approximate_mart(facts, "listing_neighbourhood")


# --- published reports -------------------------------------------------------

PUBLISHED_REPORTS = [
    top_lga_demographics,
    bottom_lga_demographics,
    lga_revenue_vs_age,
    best_listing_type,
    host_concentration,
    mortgage_cover_by_host,
    top_mortgage_cover_lga,
]


def publish_reports(
    spark: SparkSession,
    tables_dir: str,
    typed: "Typed | None" = None,
    library: W.Warehouse | None = None,
) -> DataFrame:
    """Run the seven business reports over one state of the typed tables and store each as a table.

    The tables of a run become visible together, once all are written; readers see those
    of the run before until then, and also if a report fails. ``library`` is where they are
    kept. Returns each report's name and number of rows.
    """
    t = typed or Typed(spark, tables_dir, ["accommodates", *_HISTORY_REVENUE])
    if typed is None:
        # Stored by listing, so that the reports' totals and joins per listing need no shuffle.
        state = W.Warehouse.in_shared_dir(spark, "report-state")
        facts = FX.silver_facts(t.inputs.listing_scrapes, t.columns)
        t.facts = state.write_derived(facts, "silver_facts", bucket_by="listing_id")
        t.history = state.write_derived(H.listing_snapshot(t.facts), "listing_snapshot", bucket_by="listing_id")
        t.lga_revenue = W.materialize(t.lga_revenue, "lga_revenue")  # two reports rank it
    library = library or W.Warehouse.in_shared_dir(spark, "reports")
    counts = []
    for report in PUBLISHED_REPORTS:
        name = report.__name__
        counts.append((name, library.write_derived(report(spark, tables_dir, typed=t), name).count()))
    library.commit_run()
    return spark.createDataFrame(counts, "report_name string, row_count bigint")


# --- delivery checks ---------------------------------------------------------


def duplicate_fact_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw listing rows delivered more than once, identical in every column."""
    return Q.duplicate_fact_rows(Inputs(spark, tables_dir).listing_scrapes)


def same_day_rescrapes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings scraped more than once on a day and the scrape kept."""
    return Q.same_day_rescrapes(Inputs(spark, tables_dir).listing_scrapes)


def delivery_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered file: scrape-date range and days until it landed."""
    return Q.delivery_lag(Inputs(spark, tables_dir).listing_scrapes)


def delivery_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivery: row count and whether it is loaded, loaded but not archived, or pending."""
    inputs = Inputs(spark, tables_dir)
    return Q.delivery_status(inputs.listing_scrapes, inputs.archived_files)


# --- warehouse ---------------------------------------------------------------


def refresh_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild every derived table from the input tables taken as the raw tables."""
    inputs = Inputs(spark, tables_dir)
    wh = W.Warehouse.in_shared_dir(spark)
    return W.refresh_warehouse(
        wh,
        inputs.listing_scrapes,
        inputs.lga_codes,
        inputs.lga_suburbs,
        inputs.census_g01,
        inputs.census_g02,
    )


# --- incremental loads ---------------------------------------------------------


def _split_by_registry(spark: SparkSession, tables_dir: str):
    """Rows of deliveries already committed (listed in archived_files) and the rest."""
    inputs = Inputs(spark, tables_dir)
    landed = inputs.listing_scrapes
    loaded = (
        inputs.archived_files.select(F.col("file_name").alias("source_file"), "delivered_at")
        .distinct()
    )
    keys = ["source_file", "delivered_at"]
    return landed.join(loaded, keys, "left_semi"), landed.join(loaded, keys, "left_anti")


def incremental_listing_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append to a raw listing table only deliveries not committed before.

    ``listing_scrapes`` stands for the landed deliveries and ``archived_files``
    for the deliveries earlier runs committed (archived or not). Returns the
    rows this run appended.
    """
    inputs = Inputs(spark, tables_dir)
    wh = W.Warehouse.in_shared_dir(spark)
    return L.ingest_new_deliveries(
        spark, inputs.listing_scrapes, wh.raw_path(""), earlier_loads=inputs.archived_files
    )


def silver_facts_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the deliveries not yet committed into a stored typed table built from
    the committed ones; returns the stored table after the merge."""
    committed, batch = _split_by_registry(spark, tables_dir)
    wh = W.Warehouse.in_shared_dir(spark)
    table = f"{wh.root}/silver_facts"
    state = FX.silver_facts(committed).withColumn("scrape_month", M.scrape_month())
    state.write.partitionBy("scrape_month").parquet(table)
    UP.upsert_typed_facts(spark, table, batch, staging=f"{wh.root}/staging")
    return spark.read.schema(state.schema).parquet(table).drop("scrape_month")


def snapshot_incremental_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extend a stored listing history (built from committed deliveries) with the
    deliveries not yet committed; returns the stored history after the merge."""
    committed, batch = _split_by_registry(spark, tables_dir)
    wh = W.Warehouse.in_shared_dir(spark)
    state_facts = wh.write_derived(FX.silver_facts(committed), "silver_facts_committed")
    table = f"{wh.root}/listing_history"
    history = H.listing_snapshot(state_facts)
    UP.store_history(history, table)
    UP.merge_into_history(spark, table, state_facts, batch, staging=f"{wh.root}/staging")
    return spark.read.schema(history.schema).parquet(table).drop(UP.LISTING_PART)


# --- host and area activity -----------------------------------------------------


def superhost_revenue_by_lga(
    spark: SparkSession, tables_dir: str, typed: "Typed | None" = None
) -> DataFrame:
    """Monthly revenue per area split by the host's superhost flag."""
    t = typed or Typed(spark, tables_dir, ["host_is_superhost", *_AREA_REVENUE])
    return RV.superhost_revenue_by_lga(t.facts, t.lookup)


def host_churn_by_month(
    spark: SparkSession, tables_dir: str, typed: "Typed | None" = None
) -> DataFrame:
    """Per month: active, new and departed hosts."""
    return AC.host_churn_by_month((typed or Typed(spark, tables_dir, ["host_id"])).facts)


def review_score_revenue(
    spark: SparkSession, tables_dir: str, typed: "Typed | None" = None
) -> DataFrame:
    """Revenue per active listing by guest-rating band and room type."""
    return RV.review_score_revenue((typed or Typed(spark, tables_dir)).facts)


def host_operator_groups(
    spark: SparkSession, tables_dir: str, typed: "Typed | None" = None
) -> DataFrame:
    """Host accounts that pass listings to one another, grouped as one operator."""
    return AC.host_operator_groups((typed or Typed(spark, tables_dir, ["host_id"])).facts)


def neighbourhood_spelling_suggestions(
    spark: SparkSession, tables_dir: str, max_distance: int = 2, typed: "Typed | None" = None
) -> DataFrame:
    """Closest suburb names for neighbourhoods that match no suburb."""
    t = typed or Typed(spark, tables_dir, ["listing_neighbourhood"])
    unmapped = A.unmapped_neighbourhoods(t.facts, t.suburbs, t.lookup)
    return Q.neighbourhood_spelling_suggestions(unmapped, t.suburbs, max_distance)


# --- prices and trends ----------------------------------------------------------


def price_spikes(
    spark: SparkSession, tables_dir: str, factor: int = 5, typed: "Typed | None" = None
) -> DataFrame:
    """Scrapes priced far above the listing's usual price, and the revenue they add."""
    return PR.price_spikes((typed or Typed(spark, tables_dir, _REVENUE)).facts, factor)


def suggested_listing_price(
    spark: SparkSession, tables_dir: str, typed: "Typed | None" = None
) -> DataFrame:
    """A market price for each current listing, from comparable listings' past prices."""
    return PR.suggested_listing_price((typed or Typed(spark, tables_dir)).facts)


def _facts_of_all_years(t: Typed) -> DataFrame:
    """Typed facts of the present listing files and of the earlier, narrower ones."""
    earlier = t.inputs.table("earlier_scrapes")
    return FX.silver_facts(t.inputs.listing_scrapes.unionByName(earlier, allowMissingColumns=True))


def lga_occupancy_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average booked nights per area and month against the same month a year before."""
    t = Typed(spark, tables_dir)
    return TR.lga_occupancy_trend(_facts_of_all_years(t), t.lookup)


def lga_price_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly price index per area, comparing every listing only with itself."""
    t = Typed(spark, tables_dir)
    return TR.lga_price_index(_facts_of_all_years(t), t.lookup)


def night_cap_breaches(spark: SparkSession, tables_dir: str, max_nights: int = 180) -> DataFrame:
    """Entire homes let for more nights within twelve months than a night cap allows."""
    return AC.night_cap_breaches(_facts_of_all_years(Typed(spark, tables_dir)), max_nights)


def lga_revenue_concentration(
    spark: SparkSession, tables_dir: str, typed: "Typed | None" = None
) -> DataFrame:
    """How far each area's revenue is in the hands of a few hosts."""
    t = typed or Typed(spark, tables_dir, _HOST_REVENUE)
    return AC.lga_revenue_concentration(t.facts, t.lookup)


def lga_revenue_correlations(
    spark: SparkSession, tables_dir: str, typed: "Typed | None" = None
) -> DataFrame:
    """How census measures of an area go with its revenue per active listing."""
    t = typed or Typed(spark, tables_dir, _AREA_REVENUE)
    return TR.lga_revenue_correlations(t.lga_revenue_intended, t.g01, t.g02)
