"""Test failure handling and recovery for persisted tables."""

import shutil
from datetime import date, timedelta
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import NOON, make_fact_row, frame, collect_sorted_rows
from tillhouse.schemas import FACT_SCHEMA, TIMESTAMP, LONG, columns
from tillhouse.sources import history
from tillhouse.sources.batch_log import BatchLog, RunningTotals
from tillhouse.sources.csv_output import rename_overflow_part_files
from tillhouse.sources.files import HadoopFileSystem

ID_VALUE_SCHEMA = columns(id=LONG, value=LONG)


@pytest.fixture
def table(spark, warehouse):
    table = warehouse.table("numbers", ID_VALUE_SCHEMA, "id")
    table.append(frame(spark, [(1, 10), (2, 20)], ID_VALUE_SCHEMA))
    return table


def inject_rename_failure(patch, fail_on_call):
    """Simulate a crash by raising ``OSError`` on rename number ``fail_on_call`` (1-based)."""
    original_move = HadoopFileSystem.move
    call_counter = count(1)

    def move_or_fail(fs, source, target):
        if next(call_counter) == fail_on_call:
            raise OSError("the process died")
        original_move(fs, source, target)

    patch.setattr(HadoopFileSystem, "move", move_or_fail)


def test_insert_absent_preserves_existing_rows(spark, table):
    table.insert_absent(frame(spark, [(2, 99), (3, 30)], ID_VALUE_SCHEMA))
    assert collect_sorted_rows(table.read()) == [(1, 10), (2, 20), (3, 30)]


def test_orphaned_files_from_killed_append_are_not_committed(spark, table, tmp_path):
    df = frame(spark, [(3, 30)], ID_VALUE_SCHEMA)
    df.write.parquet(str(tmp_path / "killed"))
    orphaned_dir = Path(
        table.path, "_temporary", "0", "task_202001010000_0001_m_000000"
    )
    shutil.copytree(tmp_path / "killed", orphaned_dir)

    table.insert_absent(df)

    assert collect_sorted_rows(table.read()) == [(1, 10), (2, 20), (3, 30)]


def test_failed_overwrite_leaves_table_unchanged(table):
    with pytest.raises(Exception, match="task failed"):
        table.replace(
            table.read().withColumn("value", F.raise_error("task failed").cast("long"))
        )
    assert collect_sorted_rows(table.read()) == [(1, 10), (2, 20)]


@pytest.mark.parametrize("move", [1, 2, 3, 4])
def test_interrupted_overwrite_is_atomic(table, monkeypatch, move):
    with monkeypatch.context() as patch, pytest.raises(OSError):
        inject_rename_failure(patch, move)
        table.replace(table.read().withColumn("value", F.col("value") + 1))

    if move == 1:
        assert collect_sorted_rows(table.read()) == [(1, 10), (2, 20)]
    else:
        with pytest.raises(RuntimeError, match="half replaced"):
            table.read()
        assert collect_sorted_rows(table.read_for_update()) == [(1, 11), (2, 21)]


@pytest.mark.parametrize("move", [2, 3, 4, 5, 6])
def test_interrupted_partition_overwrite_is_rolled_forward(
    spark, warehouse, monkeypatch, move
):
    unchanged_row = make_fact_row(1, 1, date(2017, 5, 1))
    updated_row = make_fact_row(2, 1, date(2018, 5, 1))
    facts = warehouse.facts
    facts.append(
        frame(
            spark,
            [
                unchanged_row,
                make_fact_row(2, 1, None),
                make_fact_row(3, 1, updated_row[1]),
            ],
            FACT_SCHEMA,
        )
    )

    with monkeypatch.context() as patch, pytest.raises(OSError):
        inject_rename_failure(patch, move)
        facts.replace_years([None, 2018], frame(spark, [updated_row], FACT_SCHEMA))

    assert collect_sorted_rows(facts.read_for_update()) == [unchanged_row, updated_row]


def test_replace_years_rejects_rows_outside_target_partitions(spark, warehouse):
    existing_row = make_fact_row(1, 1, date(2017, 5, 1))
    warehouse.facts.append(frame(spark, [existing_row], FACT_SCHEMA))
    with pytest.raises(ValueError, match="order_year=2017"):
        warehouse.facts.replace_years(
            [2018], frame(spark, [make_fact_row(2, 1, existing_row[1])], FACT_SCHEMA)
        )
    assert collect_sorted_rows(warehouse.facts.read()) == [existing_row]


def test_batch_log_rejects_batch_id_reset(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), ID_VALUE_SCHEMA)
    df = frame(spark, [(1, 1)], ID_VALUE_SCHEMA)
    log.write(0, df)
    log.write(1, df)
    with pytest.raises(RuntimeError, match="lost its checkpoint"):
        log.write(0, df)


def test_retried_batch_overwrites_previous_attempt(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), ID_VALUE_SCHEMA)
    for batch_id, value in [(2, 1), (10, 2), (10, 3)]:
        log.write(batch_id, frame(spark, [(batch_id, value)], ID_VALUE_SCHEMA))
    assert collect_sorted_rows(log.read()) == [(2, 1), (10, 3)]
    assert collect_sorted_rows(log.latest()) == [(10, 3)]
    assert collect_sorted_rows(log.latest(before=10)) == [(2, 1)]
    assert log.next_batch() == 11


@pytest.mark.parametrize("merge_every", [1, 3])
def test_running_totals_count_each_batch_once(spark, tmp_path, merge_every):
    def merge_totals(partials_df):
        return partials_df.groupBy("id").agg(F.sum("value").alias("value"))

    totals = RunningTotals(
        spark, str(tmp_path), ID_VALUE_SCHEMA, merge_totals, merge_every
    )
    for batch_id in [0, 1, 1, 2, 2, 3]:
        totals.add(batch_id, frame(spark, [(1, 1)], ID_VALUE_SCHEMA))
        assert collect_sorted_rows(totals.read()) == [(1, batch_id + 1)]

    totals.merge_now()
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "totals" / "batch=3"))
    ) == [(1, 4)]
    for batch_id in [4, 5]:
        totals.add(batch_id, frame(spark, [(1, 1)], ID_VALUE_SCHEMA))
    assert collect_sorted_rows(totals.read()) == [(1, 6)]


def test_export_files_sort_by_partition_beyond_five_digits(spark, tmp_path):
    partition_ids = [0, 20_000, 99_999, 100_000, 999_999, 1_000_000]
    for partition_id in partition_ids:
        (tmp_path / f"part-{partition_id:05d}-job-c000.csv").write_text(
            str(partition_id)
        )
    rename_overflow_part_files(HadoopFileSystem(spark, str(tmp_path)), str(tmp_path))
    assert [
        int(file.read_text()) for file in sorted(tmp_path.iterdir())
    ] == partition_ids


def test_history_preserves_all_rows_through_multilevel_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(history, "MERGED_AT_ONCE", 2)
    schema = columns(id=LONG, at=TIMESTAMP)
    log = history.CompactedHistory(spark, str(tmp_path / "log"), schema, ["id"])
    for batch_id in [0, 1, 2, 2, 3, 4]:
        log.write(
            batch_id,
            frame(spark, [(batch_id, NOON + timedelta(seconds=batch_id))], schema),
        )

    assert sorted(run.name for run in tmp_path.glob("log_runs/*-*")) == ["0-2", "0-4"]
    assert collect_sorted_rows(log.read(), "id") == [(0,), (1,), (2,), (3,), (4,)]
    assert collect_sorted_rows(log.read(before=3), "id") == [(0,), (1,), (2,)]
    assert collect_sorted_rows(
        log.around(frame(spark, [(1,), (4,)], "id long"), 5), "id"
    ) == [(1,), (4,)]
    start_micros = (int(NOON.timestamp()) + 3) * 10**6
    assert collect_sorted_rows(
        log.within("at", [(start_micros, 2**62)], 5), "id"
    ) == [(3,), (4,)]
