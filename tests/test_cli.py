from datetime import date, datetime

import pandas as pd
import pytest

from fitwright import cli
from fitwright.plans import income, scoring


def test_list_prints_every_job_with_description(capsys):
    cli.main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert len(lines) == len(cli.discover_jobs()) > 90 and all(
        line.endswith(".") for line in lines
    )


def test_options_are_cast_to_parameter_types():
    publish_options = [
        "model_name=7",
        "snapshot_date=2023-09-30",
        "processed_at=2024-01-02T03:00",
    ]
    expected = {
        "model_name": "7",
        "snapshot_date": date(2023, 9, 30),
        "processed_at": datetime(2024, 1, 2, 3),
    }
    assert cli.parse_options(scoring.score_table_publish, publish_options) == expected
    assert cli.parse_options(scoring.scoring_feature_table, ['features=["age"]']) == {
        "features": ["age"]
    }
    boosting = cli.parse_options(
        income.income_boosted_classifier, ['boosting={"trees": 99}']
    )["boosting"]
    assert (boosting.trees, boosting.depth) == (99, income.BOOSTING.depth)


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (["roc_curve", "data", "--set", "x=1"], "has no option x"),
        (["population_scoring", "data"], "bundle_dir"),
    ],
)
def test_unknown_and_missing_options_are_usage_errors(capsys, arguments, message):
    with pytest.raises(SystemExit):
        cli.main(["run", *arguments])
    assert message in capsys.readouterr().err
