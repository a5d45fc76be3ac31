import pyarrow.parquet as pq
import pytest

from fitwright.sources.bucketed import (
    join_bucketed,
    read_bucketed_table,
    write_bucketed_table,
)
from fitwright.sources.keyed import DuplicateKeyError
from tests.support import get_physical_plan, collect_sorted_rows


def reset_catalog(spark) -> None:
    """Drop the fitwright tables from the catalog to simulate a new session. Their data files are kept."""
    for entry in spark.catalog.listTables(pattern="fitwright_*"):
        spark.sql(f"DROP TABLE {entry.name}")


def test_new_session_joins_sorted_buckets_without_shuffle(spark, tmp_path):
    left_path = str(tmp_path / "it's 100% left")
    right_path = str(tmp_path / "right")
    join_keys = ["id", "a day"]
    df = (
        spark.range(300)
        .selectExpr("id", "int(id % 2) AS `a day`", "id * 2 AS double")
        .repartition(5)
    )
    write_bucketed_table(df, left_path, join_keys, 3)
    write_bucketed_table(
        df.where("id % 3 = 0").withColumnRenamed("double", "twice"),
        right_path,
        join_keys,
        3,
    )
    reset_catalog(spark)
    joined = join_bucketed(spark, left_path, right_path)
    assert collect_sorted_rows(joined) == [
        (i, i % 2, 2 * i, 2 * i) for i in range(0, 300, 3)
    ]
    assert "Exchange" not in get_physical_plan(joined)
    ids_per_file = [
        pq.read_table(path)["id"].to_pylist()
        for path in (tmp_path / "right").glob("*/*.parquet")
    ]
    assert len(ids_per_file) == 3 and all(ids == sorted(ids) for ids in ids_per_file)


def test_duplicate_key_leaves_table_unchanged_and_join_rejects_mismatched_bucketing(
    spark, table, tmp_path
):
    path = str(tmp_path / "table")
    other_path = str(tmp_path / "other")
    write_bucketed_table(table([(1,), (None,)], "id int"), path, ["id"], 2)
    with pytest.raises(DuplicateKeyError):
        write_bucketed_table(table([(2,), (2,)], "id int"), path, ["id"], 2)
    assert collect_sorted_rows(read_bucketed_table(spark, path)) == [(None,), (1,)]
    for schema, num_buckets in [("id int", 3), ("id long", 2)]:
        assert (
            collect_sorted_rows(
                write_bucketed_table(table([], schema), other_path, ["id"], num_buckets)
            )
            == []
        )
        with pytest.raises(ValueError, match="differ in their buckets or keys"):
            join_bucketed(spark, path, other_path)
