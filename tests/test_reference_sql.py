"""Every job equals its reference SQL (DuckDB, plain joins) on two table sets.

``sf0.001`` is clean generated data; ``odd`` adds nulls, repeated rows and
repeated keys. The reference SQL computes the original reports with the joins
as written, so agreement also checks the weighted (pre-aggregated) plans.
"""

from __future__ import annotations

import os

import pytest

from conftest import data_dir
from oracle import compare, duck
from staylens import jobs
from staylens.sql import available, reference_sql

# Jobs whose result is stated by another query's SQL.
SAME_AS = {"silver_facts_upsert": "silver_facts", "snapshot_incremental_merge": "listing_snapshot"}
NAMES = available() + sorted(SAME_AS)
SCALES = ["sf0.001", "odd"]


@pytest.fixture(scope="module")
def connections():
    return {scale: duck(data_dir(scale)) for scale in SCALES}


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, connections, name, scale):
    tables = data_dir(scale)
    if not os.path.isdir(tables):
        pytest.skip(f"no table folder {scale}")
    df = getattr(jobs, name)(spark, tables)
    ok, message = compare(df, connections[scale], reference_sql(SAME_AS.get(name, name)))
    assert ok, message
