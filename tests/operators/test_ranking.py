import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, element_at, lit, spark_partition_id, when

from fitwright.functions.draws import random_bits, uniform
from fitwright.operators.ranking import (
    add_random_row_numbers,
    rank_descending,
    add_row_numbers,
    running_totals,
)
from tests.support import collect_sorted_rows


@pytest.fixture
def scores(spark):
    """Return skewed scores in three groups, one with a null key. Half the rows share a score; some are null or NaN."""
    edge_case = element_at(
        lit([math.nan, None, -0.0, 0.0, math.inf, -math.inf]),
        (col("id") % 6 + 1).cast("int"),
    )
    score = (
        when(col("id") < 30, edge_case)
        .when(uniform("id", seed=1) < 0.5, 0.25)
        .otherwise(F.round(uniform("id"), 3))
    )
    group = when(col("id") % 7 > 1, "large").when(col("id") % 7 == 1, "small")
    return (
        spark.range(3000)
        .select("id", group.alias("group"), score.alias("score"))
        .repartition("id")
    )


@pytest.mark.parametrize("by", [[], ["group"]])
def test_ranks_match_pandas(scores, both_sizes, by):
    ranked_pdf = rank_descending(scores, "score", by).toPandas()
    groups = ranked_pdf.groupby(by or np.zeros(len(ranked_pdf)), dropna=False).score
    assert len(ranked_pdf) == 3000
    np.testing.assert_array_equal(
        ranked_pdf["rank"], groups.rank(method="min", ascending=False)
    )
    np.testing.assert_array_equal(
        ranked_pdf["size"], groups.transform("count").where(ranked_pdf.score.notna())
    )


def test_skewed_score_is_spread_across_partitions(spark, scores, as_if_large):
    spark.conf.set("spark.fitwright.broadcast.maxRows", "1000")
    ranked_pdf = (
        rank_descending(scores, "score")
        .withColumn("task", spark_partition_id())
        .toPandas()
    )
    assert ranked_pdf[ranked_pdf.score == 0.25].task.nunique() >= 4


def test_row_numbers_support_mixed_sort_directions(scores, both_sizes):
    df = scores.withColumn("text", (col("id") % 50).cast("string"))
    numbered_pdf = add_row_numbers(df, [desc("text"), "id"], ["group"]).toPandas()
    groups = numbered_pdf.sort_values(["text", "id"], ascending=[False, True]).groupby(
        "group", dropna=False
    )
    pd.testing.assert_series_equal(
        numbered_pdf.position, groups.cumcount().sort_index(), check_names=False
    )
    pd.testing.assert_series_equal(
        numbered_pdf["size"],
        groups.id.transform("size").sort_index(),
        check_names=False,
    )


def test_random_row_numbers_are_ordered_by_random_bits(scores, both_sizes):
    numbered_pdf = add_random_row_numbers(
        scores.withColumn("bits", random_bits("id")), col("bits")
    ).toPandas()
    assert numbered_pdf.sort_values("bits").position.tolist() == list(range(3000))


def test_running_totals_match_pandas_cumsum(scores, both_sizes):
    counts_df = scores.dropna(subset="score").groupBy("group", "score").count()
    totals_pdf = (
        running_totals(counts_df, "score", ["count"], ["group"])
        .toPandas()
        .sort_values("score", ascending=False)
    )
    groups = totals_pdf.groupby("group", dropna=False)["count"]
    assert totals_pdf.running_count.equals(
        groups.cumsum()
    ) and totals_pdf.total_count.equals(groups.transform("sum"))


def test_empty_input_returns_empty_output(scores, both_sizes):
    empty_df = scores.where(col("id") < 0)
    assert (
        collect_sorted_rows(rank_descending(empty_df, "score"))
        == collect_sorted_rows(add_row_numbers(empty_df, ["id"]))
        == []
    )
