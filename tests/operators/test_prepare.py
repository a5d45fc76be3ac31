import math

import pytest
from pyspark.sql.functions import col

from fitwright.operators import prepare
from fitwright.operators.roles import FeatureSpec, infer_spec, profile_columns
from tests.support import collect_sorted_rows, evaluate_expression


@pytest.fixture
def people(table):
    rows = [
        (1, 30.0, 7, " a", "y"),
        (2, math.nan, None, "?", None),
        (None, -0.0, 7, None, "n"),
        (4, 0.0, 8, "", "n"),
    ]
    return table(rows, "id int, age double, code int, `kind.of` string, answer string")


def test_roles_are_inferred_from_schema_unless_numeric_columns_are_specified(people):
    assert infer_spec(people.schema, "id", "answer").numeric == ["age", "code"]
    explicit_spec = infer_spec(
        people.schema, "id", numeric=["age"], exclude=["answer", "absent"]
    )
    assert list(explicit_spec.roles.values()) == [
        "key",
        "numeric",
        "int_categorical",
        "str_categorical",
        "excluded",
    ]


def test_rejects_missing_columns_and_unknown_roles(people):
    with pytest.raises(ValueError, match="lacks these columns: height"):
        infer_spec(people.schema, numeric=["height"])
    with pytest.raises(ValueError, match="Unknown roles"):
        FeatureSpec({"age": "ordinal"})


def test_profile_counts_nan_as_missing_and_empty_string_as_value(people):
    spec = infer_spec(people.schema, "id")
    column_stats = collect_sorted_rows(
        profile_columns(people, spec), "column_no", "missing", "cardinality"
    )
    assert column_stats == [(1, 1, 3), (2, 1, 2), (3, 1, 2), (4, 1, 3), (5, 1, 2)]
    assert (
        collect_sorted_rows(
            profile_columns(people.limit(0), spec), "missing", "cardinality"
        )
        == [(0, 0)] * 5
    )


def test_select_drop_and_rename_columns(people):
    assert prepare.select_features(people, -1, slice(0, 2), "age").columns == [
        "answer",
        "id",
        "age",
    ]
    assert prepare.drop_columns(people, ["absent", "age", "kind.of"]).columns == [
        "id",
        "code",
        "answer",
    ]
    assert prepare.match_column_case(prepare.upper_case_names(people), ["age"]).columns[
        :3
    ] == ["ID", "age", "CODE"]
    with pytest.raises(ValueError, match="2 names were given for 5 fields"):
        prepare.rename_by_position(people, ["a", "b"])


def test_casts_by_role_replaces_sentinels_and_fills_defaults(people):
    typed_df = prepare.cast_by_role(
        people, infer_spec(people.schema, "id", numeric=["age"])
    )
    filled_df = prepare.fill_constant(
        prepare.sentinel_to_null(typed_df, ["kind.of"], ["?"]),
        ["age", "code", "kind.of"],
    )
    assert collect_sorted_rows(filled_df.where("id = 2")) == [
        (2, 0.0, "NA", "NA", None)
    ]


def test_label_encoding_and_population_filter(people):
    assert evaluate_expression(people, prepare.binary_label(col("answer"), "n")) == [
        1,
        1,
        0,
        0,
    ]
    assert evaluate_expression(
        people, prepare.class_label(col("answer"), ["maybe", "n"])
    ) == [None, None, 1, 1]
    assert collect_sorted_rows(
        prepare.filter_population(people, ["id"], "answer", ["n"]), "id"
    ) == [(4,)]
