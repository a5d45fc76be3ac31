from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import raise_error

from fitwright import storage
from fitwright.sources.keyed import DuplicateKeyError, MergeTable, write_keyed_table
from tests.support import collect_sorted_rows, count_scanned_rows

SCHEMA = "key int, amount bigint"


def add_up(rows):
    return rows.groupBy("key").agg(F.sum("amount").alias("amount"))


def write_directly(_, path: str, content: bytes) -> None:
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    Path(path).write_bytes(content)


@pytest.fixture
def reopen(spark, tmp_path):
    return lambda: MergeTable(spark, str(tmp_path), SCHEMA, ["key"], add_up)


def test_write_overwrites_only_scoped_partitions_and_rejects_duplicate_keys(
    spark, table, tmp_path
):
    schema = "key int, day int, model string"
    path = str(tmp_path / "a table")

    def write_and_read_keys(*rows: tuple, **scope) -> list[tuple]:
        write_keyed_table(table(rows, schema), path, ["key"], ["day", "model"], scope)
        return [
            key
            for (key,) in collect_sorted_rows(
                spark.read.schema(schema).parquet(path), "key"
            )
        ]

    assert write_and_read_keys(
        (1, 1, "a/b %"), (2, 2, "a/b %"), (3, 1, ""), (4, 2, ""), (5, 3, "c")
    ) == [1, 2, 3, 4, 5]
    with pytest.raises(DuplicateKeyError, match="'key': 9"):
        write_and_read_keys((9, 1, "c"), (9, 1, "c"))
    assert write_and_read_keys((6, 2, "a/b %"), model="a/b %") == [3, 4, 5, 6]
    assert write_and_read_keys(day=1, model="") == [4, 5, 6]
    assert write_and_read_keys((7, 2, ""), day=2) == [5, 7]
    assert write_and_read_keys((8, 1, "c")) == [8]
    assert write_and_read_keys() == []


def test_failed_write_leaves_published_table_unchanged(
    spark, table, tmp_path, monkeypatch
):
    def write_with_task_failure(writer, target_path: str, *mode: str) -> None:
        spark.range(1).select(
            raise_error("disk full").cast("long").alias("key")
        ).write.save(target_path, None, *mode)

    path = str(tmp_path / "scores")
    write_keyed_table(table([(1, 5)], SCHEMA), path, ["key"])
    monkeypatch.setattr(DataFrameWriter, "parquet", write_with_task_failure)
    with pytest.raises(Exception, match="disk full"):
        write_keyed_table(table([(2, 6)], SCHEMA), path, ["key"])
    assert collect_sorted_rows(spark.read.parquet(path)) == [(1, 5)]


def test_merge_is_idempotent_across_restarts(table, reopen):
    assert collect_sorted_rows(reopen().read()) == []
    for batch_id in ["first", "second", "first"]:
        reopen().merge(batch_id, table([(1, 5), (11, 1)], SCHEMA))
    reopen().merge("empty", table([], SCHEMA))
    assert collect_sorted_rows(reopen().read()) == [(1, 10), (11, 2)]


def test_small_batches_are_compacted_without_rewriting_large_batch(
    spark, table, reopen
):
    store = reopen()
    store.merge(
        "large", spark.range(50_000).selectExpr("int(id) AS key", "1L AS amount")
    )
    [large_folder] = store.live_folders()
    for i in range(12):
        store.merge(str(i), table([(7, 1)], SCHEMA))
    first_folder, *delta_folders = store.live_folders()
    assert (
        first_folder == large_folder
        and len(delta_folders) < 8
        and spark.read.parquet(*delta_folders).count() == len(delta_folders)
    )
    assert store.read().count() == 50_000 and collect_sorted_rows(
        store.read().where("amount > 1")
    ) == [(7, 13)]


def test_key_lookup_scans_only_matching_parquet_pages(spark, table, reopen):
    reopen().merge(
        "large", spark.range(1_500_000).selectExpr("int(id) AS key", "id AS amount")
    )
    for keys in (range(7, 8), range(0, 1_500_000, 50_000), range(0, 1_500_000, 1500)):
        matched_df = reopen().read(
            only=table([(key,) for key in (*keys, *keys, -1)], "key long")
        )
        assert collect_sorted_rows(matched_df) == list(
            zip(keys, keys)
        ) and 0 < count_scanned_rows(matched_df) <= 130 * (len(keys) + 1)


def test_batch_id_is_retained_after_more_than_1000_merges(reopen, monkeypatch):
    monkeypatch.setattr(
        MergeTable, "_write", lambda *_: {"folder": "unwritten", "bytes": 1}
    )
    monkeypatch.setattr(MergeTable, "_scan", lambda *_: None)
    monkeypatch.setattr(storage, "write_bytes", write_directly)
    store = reopen()
    for i in range(1010):
        store.merge(f"day {i}", None)
    assert reopen().has_merged("day 0") and not reopen().has_merged("day 1010")


def test_uncommitted_batch_is_merged_on_retry(table, reopen, monkeypatch):
    with monkeypatch.context() as patch:
        patch.setattr(storage, "publish_json", lambda *_: None)
        reopen().merge("stopped", table([(1, 5)], SCHEMA))
    for batch_id in ("other", "stopped", "stopped"):
        reopen().merge(batch_id, table([(1, 5)], SCHEMA))
    assert collect_sorted_rows(reopen().read()) == [(1, 10)]


def test_failed_merge_leaves_table_unchanged_and_can_be_retried(table, reopen):
    changes = table([(1, 5), (11, 1)], SCHEMA)
    reopen().merge("first", changes)
    with pytest.raises(Exception, match="disk full"):
        reopen().merge(
            "second",
            changes.withColumn("amount", raise_error("disk full").cast("long")),
        )
    assert collect_sorted_rows(reopen().read()) == [
        (1, 5),
        (11, 1),
    ] and not reopen().has_merged("second")
    reopen().merge("second", changes)
    assert collect_sorted_rows(reopen().read()) == [(1, 10), (11, 2)]


def test_concurrent_writer_cannot_overwrite_commit(table, reopen):
    first_writer, second_writer = reopen(), reopen()
    first_writer.merge("a", table([(1, 5)], SCHEMA))
    with pytest.raises(FileExistsError):
        second_writer.merge("b", table([(2, 5)], SCHEMA))
    assert collect_sorted_rows(reopen().read()) == [(1, 5)]
