"""Tests for the log store, keyed tables and scratch storage."""

import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import (
    array,
    col,
    current_date,
    expr,
    input_file_name,
    lit,
    rand,
    transform,
)

from secondsale.functions.actions import sum_columns
from secondsale.plans.pair_activity import PairActivityTable
from secondsale.schema import BATCH_SCHEMA, CLICK, LOG_SCHEMA
from secondsale.sources.fingerprints import fingerprint
from secondsale.sources.keyed_table import KeyedTable
from secondsale.sources.literal import literal_table
from secondsale.sources.log_store import LogStore
from secondsale.sources.scratch import scratch_folder, temporary_folder
from secondsale.sources.tables import Marketplace
from secondsale.sources.versions import latest_version
from tests.building import (
    SimulatedCrash,
    SpyFolder,
    make_action,
    random_actions,
    settings,
    write_marketplace,
)
from tests.comparing import assert_rows, get_physical_plan

ACTIONS = random_actions(random.Random(3), 200)


def test_lookup_reads_one_bucket_and_pushes_down_key_filter(spark, folder):
    LogStore(folder, "user_id", 8).replace(literal_table(spark, ACTIONS, LOG_SCHEMA))
    store = LogStore.open(folder)
    for user_id in (2, 2**62, 12345):
        assert_rows(
            store.rows_of(user_id), [row for row in ACTIONS if row[0] == user_id]
        )
    with settings(spark, {"spark.sql.maxMetadataStringLength": "500"}):
        plan = get_physical_plan(store.rows_of(2))
    assert "EqualTo(user_id,2)" in plan
    assert len(store.rows_of(2).inputFiles()) == 1 < len(store.read().inputFiles())


def test_hot_key_is_written_by_multiple_tasks(spark, folder):
    columns = {
        name: col("id").cast(LOG_SCHEMA[name].dataType) for name in LOG_SCHEMA.names
    }
    log_df = spark.range(40_000, numPartitions=8).withColumns(
        columns | {"seller_id": lit(1).cast("long")}
    )
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k"}):
        LogStore(folder, "seller_id", 8).replace(log_df)
    assert len(LogStore.open(folder).read().inputFiles()) >= 4


@pytest.mark.parametrize(
    "value", ["id", "1"], ids=["distinct rows", "copies of one row"]
)
def test_rows_sorted_per_task_are_bounded_regardless_of_compression(
    spark, folder, monkeypatch, value
):
    monkeypatch.setattr(
        "secondsale.sources.log_store.MAX_ROWS_PER_TASK", 4_000, raising=False
    )
    columns = {
        name: expr(value).cast(LOG_SCHEMA[name].dataType) for name in LOG_SCHEMA.names
    }
    LogStore(folder, "seller_id", 2).replace(
        spark.range(40_000, numPartitions=40).withColumns(columns)
    )
    row_counts = [
        n_rows
        for _, n_rows in LogStore.open(folder)
        .read()
        .groupBy(input_file_name())
        .count()
        .collect()
    ]
    assert sum(row_counts) == 40_000 and max(row_counts) < 8_000


def test_replace_resets_rows_batch_history_and_layout(spark, folder):
    old_store = LogStore(folder, "user_id", 4)
    old_store.replace(literal_table(spark, ACTIONS, LOG_SCHEMA))
    old_store.append(literal_table(spark, [make_action(9, 9, 501)], LOG_SCHEMA), 1)
    new_store = LogStore(folder, "seller_id", 2)
    new_store.replace(literal_table(spark, [], LOG_SCHEMA))
    assert LogStore.open(folder) == new_store and new_store.read().isEmpty()
    assert new_store.append(
        literal_table(spark, [make_action(1, 1, 501)], LOG_SCHEMA), 1
    )
    assert_rows(new_store.read(), [(1, *make_action(1, 1, 501))])
    with pytest.raises(ValueError, match="stored by seller_id"):
        old_store.append(literal_table(spark, [], LOG_SCHEMA), 2)


def test_append_batches_is_idempotent_after_crash_and_preserves_existing_files(
    spark, folder
):
    row = make_action(1, 1, 501)
    store = LogStore(folder, "seller_id", 4)
    store.replace(literal_table(spark, [row], LOG_SCHEMA))
    original_files = set(store.read().inputFiles())
    batches = literal_table(spark, [(1, *row), (4, *row), (4, *row)], BATCH_SCHEMA)

    with pytest.raises(SimulatedCrash):
        LogStore.open(SpyFolder(spark, folder.path, "version=3")).append_batches(
            batches
        )
    assert_rows(store.read(), [(0, *row), (1, *row)])

    assert store.append_batches(batches) == [4]
    assert store.append_batches(batches) == []
    assert store.append(literal_table(spark, [row], LOG_SCHEMA), 2)
    assert_rows(store.read().select("batch_no"), [(0,), (1,), (2,), (4,), (4,)])
    assert original_files < set(store.read().inputFiles())


def test_compaction_preserves_rows_batches_and_side_tables(spark, folder):
    store = LogStore(folder, "user_id", 2)
    log_df = literal_table(spark, ACTIONS, LOG_SCHEMA)
    for batch_no in (1, 2):
        store.append(log_df, batch_no, alongside={"notes": spark.range(batch_no)})
    rows_before = store.read().collect()
    compacted = store.compact(n_buckets=3, alongside=["notes"])
    assert (
        compacted == LogStore.open(folder) and len(compacted.read().inputFiles()) == 3
    )
    assert_rows(compacted.read(), rows_before)
    assert_rows(compacted.rows_of(1), [row for row in ACTIONS if row[0] == 1] * 2)
    assert compacted.read_alongside("notes").count() == 3
    assert not compacted.append(log_df, 2)
    with pytest.raises(ValueError, match="in 3 buckets"):
        store.rows_of(1)


def test_keyed_table_writes_only_changed_rows_until_compaction(spark, folder):
    table = KeyedTable(folder, ["key"], max_parts=2)

    def merge(batch_no: int, *rows: tuple) -> bool:
        return table.merge(
            literal_table(spark, rows, "key long, n long"),
            [batch_no],
            sum_columns(["n"]),
        )

    assert (
        merge(0, (1, 10), (2, 20)) and merge(1, (2, 1), (3, 1)) and not merge(1, (2, 1))
    )
    assert_rows((folder / "rows").read_table("version=2"), [(2, 21), (3, 1)])
    assert merge(2, (3, 1)) and latest_version(folder).layout["buckets"] == [[3]]
    assert merge(3, (1, 1))
    assert_rows(table.read(), [(1, 11), (2, 21), (3, 2)])
    with pytest.raises(ValueError, match="mix"):
        table.merge(
            literal_table(spark, [(1, 1)], "key long, n long"),
            [3, 4],
            sum_columns(["n"]),
        )


def test_single_key_merge_reads_and_compacts_only_affected_bucket(spark, folder):
    table = KeyedTable(
        SpyFolder(spark, folder.path), ["key"], max_parts=2, rows_per_bucket=25
    )
    table.merge(
        spark.range(100).selectExpr("id AS key", "1L AS n"), [0], sum_columns(["n"])
    )
    for batch_no in (1, 2):
        table.merge_stored(
            literal_table(spark, [(7, 10)], "key long, n long"),
            [batch_no],
            sum_columns(["n"]),
        )
        assert (
            len(
                {
                    Path(file).parent.name
                    for file in table.folder.frames[
                        f"version={batch_no + 1}"
                    ].inputFiles()
                }
            )
            == 1
        )
    assert sorted(latest_version(folder).layout["buckets"]) == [[1], [1], [1], [3]]
    assert_rows(table.read(), [(key, 21 if key == 7 else 1) for key in range(100)])


def test_keyed_table_adds_buckets_as_it_grows(spark, folder):
    table = KeyedTable(folder, ["key"], max_parts=2, rows_per_bucket=25)
    for batch_no, n_keys in enumerate([0, 100, 110, 50, 0]):
        table.merge(
            spark.range(n_keys).selectExpr("id AS key", "1L AS n"),
            [batch_no],
            sum_columns(["n"]),
        )
    assert latest_version(folder).layout["buckets"] == [[3, 4]] * 4
    assert_rows(
        table.read(), [(key, 1 + (key < 100) + (key < 50)) for key in range(110)]
    )


def test_fingerprint_depends_on_files_and_filters_but_not_session(spark, tmp_path):
    data_dir = write_marketplace(tmp_path, user_log=ACTIONS)

    def fingerprint_log(session, extra_user_id: int = 99) -> str:
        log_df = Marketplace(session, data_dir).log.filter(
            col("user_id").isin(*range(50), extra_user_id)
        )
        return fingerprint(
            log_df.withColumn(
                "days", transform(array("time_stamp"), lambda day: day + 1)
            )
        )

    original = fingerprint_log(spark)
    assert original and original == fingerprint_log(
        spark.newSession()
    ) != fingerprint_log(spark, 98)
    write_marketplace(tmp_path, user_log=ACTIONS[1:])
    assert fingerprint_log(spark) != original


def test_fingerprint_is_none_for_non_file_or_nondeterministic_inputs(
    spark, small_market
):
    log_df = Marketplace(spark, small_market).log
    for df in (
        spark.range(3),
        log_df.filter(rand() < 0.5),
        log_df.withColumn("today", current_date()),
    ):
        assert fingerprint(log_df, df) is None


def test_partially_written_commit_record_is_ignored(spark, folder):
    table = KeyedTable(folder, ["key"])
    updates_df = literal_table(spark, [(1, 1)], "key long, n long")
    table.merge(updates_df, [0], sum_columns(["n"]))
    Path(folder.path, "_commits", "0000000002.json").write_text('{"base": 1, "batc')
    assert table.batches == {0}
    assert table.merge(updates_df, [1], sum_columns(["n"]))
    assert_rows(table.read(), [(1, 2)])


def test_late_arriving_rows_increment_day_counts_only_for_new_days(spark, folder):
    activity = PairActivityTable(folder)
    activity.merge(
        literal_table(
            spark,
            [
                make_action(1, 1, 501),
                make_action(1, 1, 502, CLICK),
                make_action(2, 1, 501),
            ],
            LOG_SCHEMA,
        )
    )
    rows_before = activity.read().collect()
    batch = literal_table(
        spark,
        [
            make_action(1, 1, 501),
            make_action(1, 1, 501, CLICK),
            make_action(3, 1, 1112),
        ],
        LOG_SCHEMA,
    )

    with pytest.raises(SimulatedCrash):
        PairActivityTable(SpyFolder(spark, folder.path, "version=2")).merge(batch, 1)
    assert_rows(activity.read(), rows_before)

    assert activity.merge(batch, 1) and not activity.merge(batch, 1)
    assert_rows(
        activity.read(),
        [
            (1, 1, 2, 0, 2, 0, 2, 1, 1, 502),
            (2, 1, 0, 0, 1, 0, 0, 1, None, 501),
            (3, 1, 0, 0, 1, 0, 0, 1, 1, 1112),
        ],
    )


def test_temporary_folder_is_deleted_on_exit(spark):
    with temporary_folder(spark) as temp_folder:
        temp_folder.write_record("note", {"kept": False})
        assert temp_folder.read_record("note")
    assert temp_folder.read_record("note") is None


def test_scratch_folder_on_cluster_uses_checkpoint_dir_or_raises():
    def make_cluster_session(conf: dict) -> SimpleNamespace:
        context = SimpleNamespace(
            master="yarn", applicationId="app", getCheckpointDir=lambda: None
        )
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert scratch_folder(
        make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"}), "x"
    ).path.startswith("hdfs:///shared/")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(make_cluster_session({}), "x")
