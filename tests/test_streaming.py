"""Tests that streaming jobs produce the same tables regardless of batching, arrival order and restarts."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shopstrata.definitions import load_sql_definition
from shopstrata.jobs import discover_jobs
from shopstrata.sources.schemas import CUSTOMERS, PAYMENTS
from shopstrata.sources.tables import Tables, table_name
from shopstrata.sources.warehouse import Warehouse
from shopstrata.streaming.items import REJECTS_TABLE
from shopstrata.streaming.journals import Journal
from shopstrata.streaming.orders import LATE_CHANGES, ORDER_STATUS
from shopstrata.streaming.payments import PAYMENT_MIX, start_payment_mix
from shopstrata.streaming.sinks import STATE_SETTINGS, Sinks
from tests.support import INPUT_TABLES, assert_matches_sql

STREAMING_JOBS = {
    name: job
    for name, job in discover_jobs().items()
    if job.__module__.startswith("shopstrata.streaming")
}


def write_input_batch(source_dir: str, input_dir: Path, batch_index: int) -> str:
    """Write half of each table's rows to a new file under ``input_dir``. All customers go in the first batch."""
    for spec in INPUT_TABLES:
        name = f"{table_name(spec)}.parquet"
        rows = pq.read_table(f"{source_dir}/{name}")
        split_index = len(rows) if spec == CUSTOMERS else len(rows) // 2
        (input_dir / name).mkdir(parents=True, exist_ok=True)
        pq.write_table(
            rows[split_index:] if batch_index else rows[:split_index],
            input_dir / name / f"{batch_index}.parquet",
        )
    return str(input_dir)


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_restart_processes_new_data_and_batch_replay_is_idempotent(
    spark, odd_dir, tmp_path, name
):
    job = STREAMING_JOBS[name]
    warehouse_dir = tmp_path / "warehouse"
    job(spark, write_input_batch(odd_dir, tmp_path / "inbox", 0), str(warehouse_dir))

    # Delete the commit files to simulate a crash between writing a batch and committing it.
    commits = list(warehouse_dir.glob("*/*/checkpoint/commits/*0*"))
    assert commits
    for commit in commits:
        commit.unlink()

    result = job(
        spark, write_input_batch(odd_dir, tmp_path / "inbox", 1), str(warehouse_dir)
    )
    assert_matches_sql(result, odd_dir, load_sql_definition(name))


@pytest.mark.parametrize("name", ["payment_mix_stream", "bad_review_alerts"])
def test_batch_is_reprocessed_after_write_failure(
    spark, odd_dir, tmp_path, monkeypatch, name
):
    def fail_write(*_, **__):
        raise OSError("storage is away")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="storage is away"
    ):
        patch.setattr(Warehouse, "write", fail_write)
        patch.setattr(Warehouse, "write_months", fail_write)
        STREAMING_JOBS[name](spark, odd_dir, str(tmp_path))
    assert_matches_sql(
        STREAMING_JOBS[name](spark, odd_dir, str(tmp_path)),
        odd_dir,
        load_sql_definition(name),
    )


def test_late_changes_and_invalid_lines_are_quarantined_once(spark, warehouse, odd_dir):
    STREAMING_JOBS["change_lateness_stream"](spark, odd_dir, warehouse.root)
    late_changes_sql = "SELECT DISTINCT * FROM order_updates WHERE received_at > updated_at + INTERVAL 24 HOURS"
    assert_matches_sql(warehouse.read(LATE_CHANGES.table), odd_dir, late_changes_sql)

    STREAMING_JOBS["item_stream"](spark, odd_dir, warehouse.root)
    rejects_sql = f"SELECT * EXCLUDE (dataset) FROM ({load_sql_definition('line_quarantine')}) WHERE dataset = 'order_items'"
    assert_matches_sql(warehouse.read(REJECTS_TABLE), odd_dir, rejects_sql)


def test_daily_counts_are_correct_when_batch_exceeds_broadcast_limit(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr("shopstrata.streaming.orders.MAX_BROADCAST_ROWS", 0)
    assert_matches_sql(
        STREAMING_JOBS["daily_order_stream"](spark, odd_dir),
        odd_dir,
        load_sql_definition("daily_order_stream"),
    )


def test_single_change_batch_writes_one_row(spark, warehouse, odd_dir, tmp_path):
    input_dir = write_input_batch(odd_dir, tmp_path / "inbox", 0)
    STREAMING_JOBS["order_status_stream"](spark, input_dir, warehouse.root)
    original_folders = warehouse.version(ORDER_STATUS.table).folders
    pq.write_table(
        pq.read_table(f"{odd_dir}/order_updates.parquet")[-1:],
        f"{input_dir}/order_updates.parquet/1.parquet",
    )
    STREAMING_JOBS["order_status_stream"](spark, input_dir, warehouse.root)
    assert (
        original_folders.items() < warehouse.version(ORDER_STATUS.table).folders.items()
    )
    assert warehouse.read(ORDER_STATUS.table, ["batch-1"]).count() == 1


def test_journal_compaction_does_not_duplicate_replayed_batches(spark, warehouse):
    journal = Journal("staging.numbers", max_parts=2)
    journal.declare(warehouse, spark.range(0))
    for batch_id in (0, 1, 1, 2, 2, 3):
        journal.add(warehouse, spark.range(batch_id, batch_id + 1), batch_id)
        assert len(warehouse.version(journal.table).folders) <= 2
    assert sorted(row.id for row in warehouse.read(journal.table).collect()) == [
        0,
        1,
        2,
        3,
    ]


def test_running_query_updates_table_as_files_arrive(
    spark, warehouse, odd_dir, tmp_path
):
    payments = Tables(spark, write_input_batch(odd_dir, tmp_path / "inbox", 0)).stream(
        PAYMENTS
    )
    (query,) = start_payment_mix(
        payments, Sinks(warehouse, interval="200 milliseconds")
    )
    try:
        query.processAllAvailable()
        new_file = Path(
            write_input_batch(odd_dir, tmp_path / "upload", 1),
            "raw_payments.parquet/1.parquet",
        )
        new_file.rename(tmp_path / "inbox/raw_payments.parquet/1.parquet")
        query.processAllAvailable()
    finally:
        query.stop()
    assert_matches_sql(
        warehouse.read(PAYMENT_MIX.table),
        odd_dir,
        load_sql_definition("payment_mix_stream"),
    )
    assert all(spark.conf.get(key, None) is None for key in STATE_SETTINGS)
