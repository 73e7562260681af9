"""Tests that jobs sharing a warehouse do not corrupt each other's tables."""

import itertools
import threading

from shopstrata.jobs import discover_jobs, writes_tables
from shopstrata.plans import marts, raw
from shopstrata.plans.etl import WarehouseBuild
from shopstrata.reports import geography
from shopstrata.session import run_concurrently
from shopstrata.sources.schemas import GEOLOCATION
from shopstrata.sources.tables import Tables
from shopstrata.sources.warehouse import Warehouse
from tests.support import assert_same_rows, write_files
from tests.test_build import FILES

JOBS = [(name, job) for name, job in discover_jobs().items() if writes_tables(job)]


def get_table_versions(warehouse, *layers):
    return {
        table: warehouse.version(table)
        for table in warehouse.tables()
        if table.startswith(layers)
    }


def test_shared_warehouse_results_match_isolated_runs_in_either_job_order(
    spark, odd_dir, tmp_path
):
    # The three runs share one SQL catalog, so the same job must not run concurrently.
    job_locks = {name: threading.Lock() for name, _ in JOBS}

    def run_jobs(direction):
        results = {}
        for name, job in JOBS[:: direction or 1]:
            warehouse = Warehouse(spark, f"{tmp_path}/{direction or name}")
            quarantine_versions = get_table_versions(warehouse, "quarantine")
            with job_locks[name]:
                results[name] = job(spark, odd_dir, warehouse.root).collect()
            assert (
                quarantine_versions.items()
                <= get_table_versions(warehouse, "quarantine").items()
            )
        return results

    isolated_results, *shared_results = run_concurrently(spark, run_jobs, [None, 1, -1])
    for name, results in itertools.product(isolated_results, shared_results):
        assert_same_rows(results[name], isolated_results[name])


def test_publishing_marts_in_place_preserves_raw_and_quarantine_tables(
    spark, warehouse, tmp_path
):
    WarehouseBuild(warehouse, write_files(tmp_path / "landing", FILES)).run(["raw"])
    original_versions = get_table_versions(warehouse, "raw", "quarantine")
    for job in (marts.run_mart_layer, marts.run_collated_mart_layer):
        job(spark, warehouse.root, warehouse.root)
    assert get_table_versions(warehouse, "raw", "quarantine") == original_versions
    assert warehouse.read("quarantine.reviews_limpo").count() == 1


def test_staged_centroids_are_reused_until_geolocation_changes(
    spark, warehouse, tmp_path, monkeypatch
):
    def load_geolocation(csv_rows):
        raw.load_files(
            warehouse,
            GEOLOCATION,
            write_files(tmp_path / "landing", {"a.csv": f"header\n{csv_rows}\n"}),
        )

    load_geolocation("01000,-20.5,-45.5,alfa,AA\n02000,999,0,beta,BB")
    geography.run_zip_centroids(spark, warehouse.root, warehouse.root)
    with monkeypatch.context() as patch:
        patch.delattr(geography, "prefix_centres")
        assert_same_rows(
            geography.get_or_compute_centroids(Tables(spark, warehouse.root)),
            [("01000", -20.5, -45.5)],
        )
    load_geolocation("01000,-10,-40,alfa,AA")
    assert_same_rows(
        geography.get_or_compute_centroids(Tables(spark, warehouse.root)),
        [("01000", -10.0, -40.0)],
    )
