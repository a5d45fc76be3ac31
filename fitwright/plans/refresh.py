"""Incremental training of a boosted income model: train once on historical data, then add trees for each new snapshot.

A refresh needs only its own snapshot, so the data it scans does not grow with the history. The validation split is
keyed by person, so no one is used for training in one snapshot and for validation in the next.
"""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from fitwright.functions.numeric import usable_weight
from fitwright.models.bundle import ModelBundle
from fitwright.models.histogram.boosting import BoostedTrees, fit_boosted_trees
from fitwright.models.histogram.growth import HistogramBoostingSettings
from fitwright.models.histogram.objectives import LogLoss
from fitwright.models.trees import get_top_features
from fitwright.operators.splits import bernoulli_split_column
from fitwright.operators.tabular import TabularEncoder
from fitwright.plans.census import (
    KEY,
    WEIGHT,
    build_census_spec,
    examples,
    income_label,
    read_census,
)
from fitwright.plans.reports import compute_binary_metrics, filter_splits
from fitwright.plans.scoring import PERSON, SNAPSHOT
from fitwright.sources.tables import JobOutput, ensure_parallelism

MODEL_NAME = "income_refreshed"
TRAIN_FRACTION = 0.85
NUM_REPORTED_FEATURES = 10

HISTORY_BOOSTING = HistogramBoostingSettings(
    rounds=12, learning_rate=0.3, depth=3, leaves=None, patience=3
)
REFRESH_BOOSTING = replace(HISTORY_BOOSTING, rounds=8, learning_rate=0.15)


def train_income_booster(
    spark: SparkSession,
    data_dir: str,
    model_dir: str,
    before: date | None = None,
    boosting: HistogramBoostingSettings = HISTORY_BOOSTING,
) -> None:
    """Fit weighted boosted trees on all snapshots, or those ``before`` a date. Save the best iteration as a bundle."""
    census_df = read_census(spark, data_dir)
    labelled_df = _with_roles(
        census_df.where(col(SNAPSHOT) < before) if before else census_df
    )
    encoder = TabularEncoder.fit(
        filter_splits(labelled_df, "train"),
        build_census_spec(census_df, codes_as_numbers=True),
    )
    result = fit_boosted_trees(
        examples(encoder, labelled_df),
        KEY,
        len(encoder.spec.features),
        LogLoss(),
        boosting,
    )
    ModelBundle(MODEL_NAME, result.best, encoder, [KEY], "boosted_trees").save(
        spark, model_dir
    )


def refresh_income_booster(
    spark: SparkSession,
    data_dir: str,
    model_dir: str,
    output_dir: str | None = None,
    snapshot_date: date | None = None,
    boosting: HistogramBoostingSettings = REFRESH_BOOSTING,
) -> DataFrame:
    """Continue boosting on one snapshot (the latest by default), and score its records before and after the refresh.

    The refreshed ``bundle`` is versioned by snapshot date and keeps the saved encoder, so the next refresh can
    warm-start from it. If the snapshot has a weighted validation loss, trees are added only when they reduce it.
    """
    output = JobOutput(spark, "refresh_income_booster", output_dir)
    base_bundle = ModelBundle.load(spark, model_dir)
    if not isinstance(base_bundle.model, BoostedTrees):
        raise ValueError(f"{model_dir} holds no trees that boosting can continue.")
    snapshot_date = snapshot_date or _get_latest_snapshot_date(spark, data_dir)
    feature_names = base_bundle.encoder.spec.features
    examples_df = examples(
        base_bundle.encoder,
        _with_roles(read_census(spark, data_dir).where(col(SNAPSHOT) == snapshot_date)),
    )
    result = fit_boosted_trees(
        examples_df,
        KEY,
        len(feature_names),
        LogLoss(),
        boosting,
        initial=base_bundle.model,
    )
    refreshed_bundle = replace(
        base_bundle,
        model=result.best,
        version=str(snapshot_date),
        build_month=f"{date.today():%Y%m}",
    )
    refreshed_bundle.save(spark, output.path("bundle"))

    for stage, model in (("before", base_bundle.model), ("after", result.best)):
        stage_cols = {
            f"rounds_{stage}": lit(len(model.rounds)),
            f"score_{stage}": col("output")[1],
        }
        examples_df = model.predict(examples_df).withColumns(stage_cols)
    predictions = output.write("predictions", examples_df.drop("features", "output"))
    test_df = filter_splits(predictions, "test")
    output.report(
        rounds=result.history,
        top_features=dict(
            get_top_features(result.best, feature_names, NUM_REPORTED_FEATURES)
        ),
        test_before=compute_binary_metrics(
            test_df.withColumnRenamed("score_before", "score")
        ),
        test_after=compute_binary_metrics(
            test_df.withColumnRenamed("score_after", "score")
        ),
    )
    return predictions


def income_boosted_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    history_boosting: HistogramBoostingSettings = HISTORY_BOOSTING,
    boosting: HistogramBoostingSettings = REFRESH_BOOSTING,
) -> DataFrame:
    """Train and save a ``history`` model on all snapshots but the latest, then reload and refresh it on the latest."""
    output = JobOutput(spark, "income_boosted_refresh", output_dir)
    latest_date = _get_latest_snapshot_date(spark, data_dir)
    train_income_booster(
        spark, data_dir, output.path("history"), latest_date, history_boosting
    )
    return refresh_income_booster(
        spark, data_dir, output.path("history"), output.folder, latest_date, boosting
    )


def _get_latest_snapshot_date(spark: SparkSession, data_dir: str) -> date:
    return read_census(spark, data_dir).agg(F.max(SNAPSHOT)).first()[0]


def _with_roles(census_df: DataFrame) -> DataFrame:
    split = when(
        col("source_file") == "train", bernoulli_split_column(PERSON, TRAIN_FRACTION)
    ).otherwise("test")
    training_cols = {
        "split": split,
        "label": income_label(),
        "weight": usable_weight(col(WEIGHT)),
    }
    return ensure_parallelism(census_df).withColumns(training_cols)


JOBS = [train_income_booster, refresh_income_booster, income_boosted_refresh]
