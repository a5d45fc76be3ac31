import math

import pytest
from pyspark.sql.functions import col, md5

from fitwright.functions import numeric
from fitwright.functions.columns import with_pushdown_barrier, constant, named
from fitwright.functions.draws import uniform
from tests.support import get_physical_plan, evaluate_expression

NAN, INF = math.nan, math.inf


def test_parse_decimal_accepts_only_plain_decimals(table):
    valid = {"0": 0.0, "-1.50": -1.5, "007": 7.0}
    invalid = [
        "?",
        "",
        " 1",
        "1\n",
        "1.",
        ".5",
        "+1",
        "1e3",
        "NaN",
        "1,204",
        "1d",
        "\N{ARABIC-INDIC DIGIT ONE}",
        None,
    ]
    df = table([(text,) for text in [*valid, *invalid]], "text string")
    assert evaluate_expression(df, numeric.parse_decimal(col("text"))) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (numeric.finite, [-7.0, 0.0, 2.0, None, None, None]),
        (numeric.clip, [-5.0, 0.0, 2.0, 5.0, None, None]),
        (numeric.usable_weight, [0.0, 0.0, 2.0, 0.0, 0.0, 0.0]),
    ],
)
def test_missing_and_extreme_values(table, function, expected):
    df = table([(-7.0,), (0.0,), (2.0,), (INF,), (NAN,), (None,)], "x double")
    assert evaluate_expression(df, function(col("x"))) == expected


def test_log_offset_is_defined_at_zero_and_null_for_negative_values(table):
    amounts_df = table([(0.0,), (-0.001,), (-3.0,)], "x double")
    assert evaluate_expression(amounts_df, numeric.log_offset(col("x"))) == [
        pytest.approx(math.log(0.001)),
        None,
        None,
    ]


def test_huber_and_sigmoid(table):
    errors_df = table([(0.5,), (-3.0,), (-5000.0,)], "x double")
    assert evaluate_expression(errors_df, numeric.huber(col("x"))) == [
        0.125,
        2.5,
        4999.5,
    ]
    assert evaluate_expression(errors_df, numeric.sigmoid(col("x"))) == pytest.approx(
        [0.622459, 0.047426, 0.0], abs=1e-6
    )


def test_unmetered_watt_hours_is_null_if_any_reading_is_null(table):
    readings_df = table(
        [(1.2, 3.0, 4.0), (1.2, None, 4.0)], "total double, a double, b double"
    )
    assert evaluate_expression(
        readings_df, numeric.unmetered_watt_hours(col("total"), [col("a"), col("b")])
    ) == [13.0, None]


def test_samples_are_uniform_and_uncorrelated_across_seeds(spark):
    samples = (
        spark.range(5000)
        .select(uniform("id").alias("a"), uniform("id", seed=1).alias("b"))
        .toPandas()
    )
    assert samples.a.between(0, 1, inclusive="left").all()
    assert abs(samples.a.mean() - 0.5) < 0.02 and abs(samples.a.corr(samples.b)) < 0.05


def test_special_characters_in_column_names_and_constants(spark):
    df = spark.range(1).toDF("it's a.`b`")
    assert evaluate_expression(df, named("it's a.`b`")) == [0]
    assert evaluate_expression(
        df, constant({'"\\': [0.1]}, "map<string,array<double>>")
    ) == [{'"\\': [0.1]}]


def test_pushdown_barrier_prevents_recomputing_column_in_filter(spark):
    filtered_df = with_pushdown_barrier(
        spark.range(3), digest=md5(col("id").cast("string"))
    ).where(col("digest") > "8")
    assert get_physical_plan(filtered_df).count("md5(") == 1
