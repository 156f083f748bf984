"""Warehouse storage: raw tables, typed tables, the listing history and marts.

Layout under one root folder (on shared storage):

- ``raw/<table>``: append-only raw tables. The raw listing table is
  partitioned by delivery, so replaying a delivery overwrites only its own
  partition (dynamic partition overwrite) and never duplicates it.
- ``raw/loaded_deliveries``: one row per committed delivery, appended after
  the delivery's rows are committed.
- ``derived/<run>/<table>``: every refresh writes all derived tables into a
  new run folder and writes ``derived/<run>/_committed`` last. Readers take
  the latest committed run, so a refresh that fails part-way leaves no partly
  written table visible, and a rerun with the same input gives the same
  tables.

The root comes from the caller, or from the session's shared folder (see
:func:`shared_dir`); the library never falls back to a machine-local folder.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions import measures as M
from staylens.operators import dimensions as D
from staylens.operators import facts as FX
from staylens.operators import history as H
from staylens.plans.marts import MARTS, monthly_mart
from staylens.schemas import RAW_LISTING_COLUMNS
from staylens.sources import landing as L

COMMIT_MARKER = "_committed"
# Catalog database holding the bucketed derived tables.
CATALOG_DATABASE = "staylens"


def shared_dir(spark: SparkSession) -> str:
    """The session's shared folder for stored tables.

    ``spark.checkpoint.dir`` when set (the folder the cluster names for
    lineage cuts), else the session's ``spark.sql.warehouse.dir`` (where the
    catalog keeps managed tables). Both are cluster settings that point at
    storage every executor reaches; the library never invents a local folder.
    """
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
        or spark.conf.get("spark.sql.warehouse.dir", None)
    )
    if not folder:
        raise RuntimeError(
            "No shared folder: set spark.checkpoint.dir to storage every executor can reach."
        )
    return folder.rstrip("/")


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Store ``df`` as Parquet in a new folder under the shared folder and read it back.

    Used where one intermediate feeds several branches of a plan: the branches
    then read stored columns (pruned per branch) instead of each recomputing
    it, and the lineage is cut, so a lost executor costs a re-read rather than
    a recomputation from the raw rows.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/staylens-stage-{uuid.uuid4().hex}/{name}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def new_run_id() -> str:
    """Sortable, unique id of one run: UTC time then a random suffix."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


@dataclass
class Warehouse:
    """Paths and read/write helpers for one warehouse root."""

    spark: SparkSession
    root: str
    run_id: str = field(default_factory=new_run_id)

    @classmethod
    def in_shared_dir(cls, spark: SparkSession, name: str = "warehouse") -> "Warehouse":
        """A fresh warehouse under the session's shared folder."""
        return cls(spark, f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}")

    # raw tables ----------------------------------------------------------

    def raw_path(self, table: str) -> str:
        return f"{self.root}/raw/{table}"

    def read_raw(self, table: str) -> DataFrame:
        return self.spark.read.parquet(self.raw_path(table))

    def append_raw(self, df: DataFrame, table: str) -> None:
        df.write.mode("append").parquet(self.raw_path(table))

    # derived tables ------------------------------------------------------

    def run_path(self, run_id: str | None = None) -> str:
        return f"{self.root}/derived/{run_id or self.run_id}"

    def write_derived(
        self,
        df: DataFrame,
        table: str,
        partition_by: list[str] | None = None,
        bucket_by: str | None = None,
        buckets: int | None = None,
    ) -> DataFrame:
        """Write one derived table of this run and return it read back.

        ``bucket_by`` stores the table hash-bucketed (and sorted) by that
        column and registers it in the catalog, so later joins, windows and
        aggregations on the column read co-partitioned buckets instead of
        shuffling. ``buckets`` defaults to the session's shuffle partitions.
        """
        path = f"{self.run_path()}/{table}"
        if bucket_by is None:
            writer = df.write.mode("overwrite")
            if partition_by:
                writer = writer.partitionBy(*partition_by)
            writer.parquet(path)
            return self.spark.read.schema(df.schema).parquet(path)  # an empty table has no files to tell it
        count = buckets or int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        # One task per bucket, so each bucket is one file per partition value
        # instead of one file per writing task.
        writer = df.repartition(count, bucket_by).write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        name = self.catalog_name(table)
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {CATALOG_DATABASE}")
        writer.bucketBy(count, bucket_by).sortBy(bucket_by).option("path", path).saveAsTable(name)
        return self.spark.table(name)

    def catalog_name(self, table: str, run_id: str | None = None) -> str:
        """Catalog name of a bucketed derived table of a run."""
        run = (run_id or self.run_id).replace("-", "_")
        return f"{CATALOG_DATABASE}.{table}_{run}"

    def commit_run(self) -> None:
        """Mark this run's derived tables as complete (written last)."""
        marker = self.spark.createDataFrame(
            [(self.run_id, datetime.now(timezone.utc))], "run_id string, committed_at timestamp"
        )
        marker.coalesce(1).write.mode("overwrite").parquet(f"{self.run_path()}/{COMMIT_MARKER}")

    def latest_run(self) -> str:
        """Id of the latest committed run."""
        markers = self.spark.read.parquet(f"{self.root}/derived/*/{COMMIT_MARKER}")
        return markers.agg(F.max("run_id")).first()[0]

    def read_derived(self, table: str, run_id: str | None = None) -> DataFrame:
        """A derived table of a run (default: the latest committed one).

        Bucketed tables are read through the catalog, which keeps their
        bucketing; a session whose catalog does not know the table reads the
        same files by path.
        """
        run = run_id or self.latest_run()
        name = self.catalog_name(table, run)
        if self.spark.catalog.tableExists(name):
            return self.spark.table(name)
        return self.spark.read.parquet(f"{self.run_path(run)}/{table}")


# --- refresh ----------------------------------------------------------------

# Derived tables in build order: typed tables and the history before the marts.
DERIVED_TABLES = [
    "silver_facts",
    "fact_quarantine",
    "listing_snapshot",
    "silver_lga_codes",
    "silver_lga_suburbs",
    "silver_census_g01",
    "silver_census_g02",
    *MARTS,
]


def refresh_warehouse(
    warehouse: Warehouse,
    listing_raw: DataFrame,
    lga_code_raw: DataFrame,
    lga_suburb_raw: DataFrame,
    census_g01_raw: DataFrame,
    census_g02_raw: DataFrame,
) -> DataFrame:
    """Rebuild every derived table from the raw tables; return their row counts.

    Typed facts and the listing history are stored bucketed by ``listing_id``:
    the history window, per-listing totals and joins on listing then read
    co-partitioned buckets. Typed facts are written partitioned by scrape month and
    then read back,
    so the history and the marts start from the stored table instead of
    recomputing the parse and de-duplication (a lineage cut on shared storage).
    Any failure propagates to the caller before the run is committed.
    """
    counts: list[tuple[str, int]] = []

    def save(df: DataFrame, name: str, partition_by=None, bucket_by=None) -> DataFrame:
        stored = warehouse.write_derived(df, name, partition_by, bucket_by)
        counts.append((name, stored.count()))
        return stored

    facts = save(
        FX.silver_facts(listing_raw).withColumn("scrape_month", M.scrape_month()),
        "silver_facts",
        ["scrape_month"],
        bucket_by="listing_id",
    ).drop("scrape_month")
    save(FX.fact_quarantine(listing_raw), "fact_quarantine")
    save(H.listing_snapshot(facts), "listing_snapshot", bucket_by="listing_id")
    save(D.silver_lga_codes(lga_code_raw), "silver_lga_codes")
    save(D.silver_lga_suburbs(lga_suburb_raw), "silver_lga_suburbs")
    save(D.silver_census_g01(census_g01_raw), "silver_census_g01")
    save(D.silver_census_g02(census_g02_raw), "silver_census_g02")
    for mart, key in MARTS.items():
        save(monthly_mart(facts, key), mart)
    warehouse.commit_run()
    return warehouse.spark.createDataFrame(counts, "table_name string, row_count bigint")


# --- the scheduled job ----------------------------------------------------------


def load_and_refresh(
    warehouse: Warehouse,
    dimension_landing: str,
    listing_folders: list[str],
    earlier_loads: DataFrame | None = None,
    multi_line: bool = True,
) -> DataFrame:
    """Create missing raw tables, load the dimension files, then new listing deliveries, then rebuild.

    The first run may come before any listing file: pass no folders or empty ones, and
    every table exists without rows.
    Steps run in order and any failure stops the run before later steps
    start. Rerunning is safe: the delivery registry under the warehouse's raw
    folder (plus ``earlier_loads``, deliveries committed by other means) keeps
    every delivery from loading twice, and the rebuild writes a new run.
    Returns ``(table_name, row_count)`` for the raw tables and every derived
    table after the run.
    """
    spark = warehouse.spark
    raw_root = warehouse.raw_path("").rstrip("/")
    L.create_raw_tables(spark, raw_root)
    for file_name in L.DIMENSION_FILES:
        L.load_dimension_file(spark, dimension_landing, file_name, raw_root, multi_line)
    loaded = L.read_registry(spark, raw_root).select("source_file", "delivered_at")
    if earlier_loads is not None:
        loaded = loaded.union(earlier_loads.select(earlier_loads["file_name"], "delivered_at"))
    landed = L.read_listing_files(spark, listing_folders, multi_line, loaded) if listing_folders else None
    if landed is not None:
        L.ingest_new_deliveries(spark, landed, raw_root, earlier_loads)

    listing = warehouse.read_raw(L.LISTING_RAW_TABLE).select(*RAW_LISTING_COLUMNS)
    dims = {table: warehouse.read_raw(table).select(*columns) for table, columns in L.DIMENSION_FILES.values()}
    derived = refresh_warehouse(
        warehouse,
        listing,
        dims["lga_code_raw"],
        dims["lga_suburb_raw"],
        dims["census_g01_raw"],
        dims["census_g02_raw"],
    )
    raw_counts = [(name, df.count()) for name, df in dims.items()]
    raw_counts.append((L.LISTING_RAW_TABLE, listing.count()))
    counts = spark.createDataFrame(raw_counts, "table_name string, row_count bigint")
    return counts.unionByName(derived)
