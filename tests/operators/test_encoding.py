import math

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, format_string, lit

from fitwright.operators import categories
from fitwright.operators.roles import FeatureSpec
from fitwright.operators.scaling import GroupScaler, Scaler
from fitwright.operators.tabular import TabularEncoder
from tests.support import get_physical_plan, collect_sorted_rows, evaluate_expression

SCHEMA = "id int, colour string, size double, code int"
SPEC = FeatureSpec(
    {
        "id": "key",
        "colour": "str_categorical",
        "size": "numeric",
        "code": "int_categorical",
    }
)


@pytest.fixture
def train(table):
    return table(
        [
            (1, "red", 1.0, 2),
            (2, "Red", 2.0, 10),
            (3, "red", 3.0, 1),
            (4, None, None, 2),
        ],
        SCHEMA,
    )


@pytest.fixture
def later(table):
    return table(
        [(5, "blue", 4.0, 10), (6, None, math.inf, None), (7, "", 0.0, 2)], SCHEMA
    )


def test_scaler_uses_population_stddev_of_finite_values(train, later):
    scaler = Scaler.fit(train, ["size"])
    assert evaluate_expression(later, scaler.scaled("size"))[0] == pytest.approx(
        2.449490
    )
    assert evaluate_expression(later, scaler.vector(limit=2)) == [[2.0], [0.0], [-2.0]]


def test_minmax_does_not_clip_and_is_invertible(train, later):
    scaler = Scaler.fit(train, ["size"], "minmax")
    assert collect_sorted_rows(scaler.transform(later.where("id = 5")), "size") == [
        (1.5,)
    ]
    assert (
        evaluate_expression(later, scaler.restored("size", scaler.scaled("size")))[0]
        == 4.0
    )


def test_constant_and_all_null_columns_use_unit_scale(spark):
    df = spark.range(0, 999, 1, 7).select(
        lit(0.1).alias("same"), lit(None).cast("double").alias("none")
    )
    assert Scaler.fit(df, ["same", "none"]) == Scaler(
        {"same": 0.1, "none": 0.0}, {"same": 1.0, "none": 1.0}
    )


def test_group_scaler_scales_per_group_and_drops_unseen_groups(table, both_sizes):
    df = table([(1, 10.0), (1, 20.0), (2, 5.0), (3, 1.0)], "group int, x double")
    scaler = GroupScaler.fit(df.where("group < 3"), ["group"], ["x"], "minmax")
    assert collect_sorted_rows(
        scaler.attach(df).select("group", scaler.scaled("x"))
    ) == [(1, 0.0), (1, 1.0), (2, 0.0)]


def test_category_vocab_is_sorted_lexicographically(train, both_sizes):
    index = categories.category_vocab(train, ["colour", "code"])
    expected = [
        ("code", 0, "1"),
        ("code", 1, "10"),
        ("code", 2, "2"),
        ("colour", 0, "Red"),
        ("colour", 1, "red"),
    ]
    assert (
        collect_sorted_rows(index.table, "column_name", "code", "category") == expected
    )


def test_frequency_index_breaks_ties_lexicographically_and_respects_max_values(
    train, later
):
    index = categories.frequency_index(train, ["code"], max_values=2)
    assert collect_sorted_rows(index.table, "code", "category") == [(0, "2"), (1, "1")]
    assert collect_sorted_rows(index.encode(later), "id", "codes") == [
        (5, [None]),
        (6, [None]),
        (7, [0]),
    ]
    with pytest.raises(PySparkException, match="vocabulary lacks"):
        index.encode(later, strict=True).collect()


def test_high_cardinality_column_is_encoded_with_join(spark, both_sizes):
    df = spark.range(3000).select(
        "id", format_string("%05d", "id").alias("wide"), (col("id") % 2).alias("narrow")
    )
    encoded_df = categories.category_vocab(
        df.where("id < 2000"), ["narrow", "wide"]
    ).encode(df)
    assert "Join" in get_physical_plan(encoded_df)
    assert collect_sorted_rows(encoded_df, "id", "codes") == [
        (i, [i % 2, i if i < 2000 else None]) for i in range(3000)
    ]


def test_sparse_one_hot_omits_unseen_categories_and_zeros(train, later):
    vectors_df = categories.sparse_one_hot(
        later.where("id != 6"),
        categories.category_vocab(train, ["colour", "code"]),
        ["size"],
    )
    assert collect_sorted_rows(vectors_df, "id", "width", "slots", "entries") == [
        (5, 6, [3, 5], [1.0, 4.0]),
        (7, 6, [4], [1.0]),
    ]


def test_hash_sign_in_category_does_not_change_source_feature(table):
    index = categories.category_vocab(table([("a#b",), ("c",)], "tag string"), ["tag"])
    sources_df = categories.group_by_source_feature(
        categories.get_encoded_names(index, ["tag", "age"])
    )
    assert collect_sorted_rows(sources_df) == [("age", 2, 2, 1), ("tag", 1, 0, 2)]


@pytest.mark.parametrize(
    ("missing", "expected"),
    [
        ("null", [(5, [3, 4, 1], 1), (6, [0, 0, 3], 1), (7, [3, 0, 2], 1)]),
        ("null_or_empty", [(5, [3, 4, 1], 1), (6, [0, 0, 3], 1), (7, [0, 0, 2], 0)]),
        ("none", [(5, [2, 4, 1], 1), (6, [2, 0, 3], 2), (7, [2, 0, 2], 1)]),
    ],
)
def test_encoder_maps_unseen_categories_to_max_code_plus_one(
    train, later, missing, expected
):
    encoded_df = TabularEncoder.fit(train, SPEC, missing=missing).transform(later)
    assert collect_sorted_rows(encoded_df) == expected
    assert "Exchange" not in get_physical_plan(encoded_df)


def test_encoder_with_max_values_treats_rare_categories_as_unseen(train):
    encoder = TabularEncoder.fit(train, SPEC, max_values=1)
    assert encoder.code_counts == (2, 0, 2)
    assert collect_sorted_rows(encoder.transform(train), "id", "unseen") == [
        (1, 0),
        (2, 2),
        (3, 1),
        (4, 1),
    ]


def test_reloaded_and_column_subset_encoders_match_original(
    spark, train, later, tmp_path
):
    encoder = TabularEncoder.fit(train, SPEC, standardize=True)
    encoder.save(spark, str(tmp_path))
    expected = collect_sorted_rows(encoder.transform(later), "id", "features")
    reordered_df = later.select("code", "size", "colour", "id").toDF(
        "CODE", "Size", "colour", "id"
    )
    assert (
        collect_sorted_rows(
            TabularEncoder.load(spark, str(tmp_path)).transform(reordered_df),
            "id",
            "features",
        )
        == expected
    )
    subset_df = encoder.only(["code", "size"]).transform(later)
    assert collect_sorted_rows(subset_df, "id", "features") == [
        (key, [code, size]) for key, (_, size, code) in expected
    ]
