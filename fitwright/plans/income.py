"""Binary classifiers that predict high income from census records."""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, concat, lit, when

from fitwright import storage
from fitwright.functions.numeric import usable_weight
from fitwright.models.bundle import ModelBundle
from fitwright.models.estimators import EstimatorModel
from fitwright.models.linear import fit_logistic
from fitwright.models.sparse import IndicatorEncoder, fit_sparse_logistic
from fitwright.models.tabular import tabular_network
from fitwright.models.training import Run, Training, fit_network
from fitwright.models.trees import (
    BoostingSettings,
    fit_boosted_classifier,
    get_top_features,
)
from fitwright.operators import metrics
from fitwright.operators.prepare import fill_constant
from fitwright.operators.scaling import Scaler
from fitwright.operators.splits import bernoulli_split_column, holdout_split
from fitwright.operators.tabular import TabularEncoder
from fitwright.plans.census import (
    METADATA_COLUMNS,
    KEY,
    NUMERIC_COLUMNS,
    WEIGHT,
    build_census_spec,
    examples,
    filter_by_source_file,
    income_label,
    read_census,
)
from fitwright.plans.reports import (
    to_binary_predictions,
    compute_binary_metrics,
    filter_splits,
)
from fitwright.session import run_concurrently
from fitwright.sources.delimited import read_with_defaults, write_delimited
from fitwright.sources.tables import JobOutput, small_table, ensure_parallelism

MODEL_NAME = "income_propensity"
BOOSTED = "INCOME_BOOSTED"
WEIGHTED = "INCOME_WEIGHTED"
ONEHOT = "INCOME_ONEHOT"

BOOSTING = BoostingSettings(trees=20, depth=3, min_leaf_rows=20)
WEIGHTED_TRAINING = Training(
    epochs=20,
    learning_rate=0.005,
    decay=0.9,
    weight_decay=0.001,
    selection=0.01,
    patience=5,
)
ONEHOT_TRAINING = Training(
    epochs=8, learning_rate=0.005, decay=0.85, weight_decay=0.001, selection=0.005
)

# Column groups to cross. Each combination of values gets its own indicator feature.
FEATURE_CROSSES = (
    ("education", "major_occupation_code"),
    ("marital_stat", "sex"),
    ("detailed_industry_recode", "detailed_occupation_recode"),
    ("country_of_birth_self", "education", "major_occupation_code"),
)


class FitResult(NamedTuple):
    """A trained model bundle, all encoded records with their split and label, and the training run for networks."""

    bundle: ModelBundle
    encoded: DataFrame
    run: Run | None = None

    def predictions(self, *extra_columns: str) -> DataFrame:
        return to_binary_predictions(
            self.bundle.model.predict(self.encoded),
            KEY,
            "split",
            "label",
            *extra_columns
        )


def income_boosted_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    boosting: BoostingSettings = BOOSTING,
) -> DataFrame:
    """Train boosted trees on 85% of the training file, save the ``bundle`` and score all records."""
    output = JobOutput(spark, "income_boosted_classifier", output_dir)
    fitted = _fit_boosted(read_census(spark, data_dir), boosting)
    predictions = _save_bundle_and_predictions(
        output, fitted.bundle, fitted.predictions()
    )
    output.report(valid=compute_binary_metrics(filter_splits(predictions, "valid")))
    return predictions


def income_weighted_network(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    training: Training = WEIGHTED_TRAINING,
) -> DataFrame:
    """Train a network with sample weights, save the best ``bundle`` and score all records.

    Training stops early on validation loss. The splits are staged as headerless CSV files and read back with the
    feature spec's types and defaults. Monetary amounts are long-tailed, so the network also receives a log
    transform of each numeric column.
    """
    output = JobOutput(spark, "income_weighted_network", output_dir)
    fitted = _fit_weighted(read_census(spark, data_dir), output, training)
    predictions = _save_bundle_and_predictions(
        output, fitted.bundle, fitted.predictions("weight").drop("predicted")
    )
    run = fitted.run
    output.report(
        epochs=run.history,
        best_epoch=run.best_epoch,
        test=compute_binary_metrics(filter_splits(predictions, "test")),
    )
    return predictions


def income_onehot_network(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    training: Training = ONEHOT_TRAINING,
) -> DataFrame:
    """Train a network on one-hot encoded features with a 20% holdout, save the ``bundle`` and score all records.

    Each score stays in the same keyed row as its label, so a shuffle cannot misalign them.
    """
    output = JobOutput(spark, "income_onehot_network", output_dir)
    fitted = _fit_onehot(read_census(spark, data_dir), training)
    predictions = _save_bundle_and_predictions(
        output, fitted.bundle, fitted.predictions()
    )
    output.report(
        epochs=fitted.run.history,
        valid=compute_binary_metrics(filter_splits(predictions, "valid")),
    )
    return predictions


def train_income_models(spark: SparkSession, data_dir: str, models_dir: str) -> None:
    """Train the boosted, weighted and one-hot income models, and save each as a bundle under its name.

    Each saved bundle is verified to reproduce the in-memory model's scores on all records.
    """
    records = read_census(spark, data_dir)
    temp_output = JobOutput(spark, "train_income_models")

    def train_and_save(fit_fn) -> None:
        bundle = fit_fn(records).bundle
        bundle.save(spark, storage.join(models_dir, bundle.name))
        bundle.verify(
            storage.join(models_dir, bundle.name), ensure_parallelism(records)
        )

    fit_fns = (_fit_boosted, partial(_fit_weighted, output=temp_output), _fit_onehot)
    run_concurrently(spark, *[partial(train_and_save, fit_fn) for fit_fn in fit_fns])


def weighted_logistic_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit weighted logistic regression to convergence on standardized numeric columns and return its coefficients."""
    records = filter_by_source_file(read_census(spark, data_dir), "train").withColumn(
        "weight", usable_weight(col(WEIGHT))
    )
    imputed = fill_constant(records.where(col("weight") > 0), NUMERIC_COLUMNS)
    train_df = imputed.select(
        KEY,
        Scaler.fit(imputed, NUMERIC_COLUMNS).vector().alias("features"),
        income_label().alias("label"),
        "weight",
    )
    model = fit_logistic(train_df, KEY, len(NUMERIC_COLUMNS))
    logits = concat(array(lit(0.0)), model.margins(col("features")))
    losses = train_df.withColumn("logits", logits).withColumn(
        "loss", metrics.logit_loss(col("label"), col("logits"))
    )
    loss_summary = metrics.log_loss(losses, weight="weight").first()
    terms = zip(
        [*NUMERIC_COLUMNS, "intercept"], [*model.coefficients[0], *model.intercepts]
    )
    schema = "term string, coefficient double, mean_loss double, records bigint"
    return small_table(
        spark,
        [(*term, loss_summary.weighted_loss, loss_summary.examples) for term in terms],
        schema,
    )


def income_crossed_logistic(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    crosses: Sequence[Sequence[str]] = FEATURE_CROSSES,
    penalty: float = 0.003,
) -> DataFrame:
    """Fit a weighted logistic ``model`` with one-hot encoded categories and feature crosses, and score all records.

    Features stay sparse from encoding through scoring, so no vocabulary needs to be truncated.
    """
    output = JobOutput(spark, "income_crossed_logistic", output_dir)
    records = read_census(spark, data_dir)
    terms = [*[(name,) for name in build_census_spec(records).categorical], *crosses]
    training_columns = {
        "split": _split_column(),
        "label": income_label(),
        "weight": usable_weight(col(WEIGHT)),
    }
    labelled = ensure_parallelism(records).withColumns(training_columns)
    encoder = IndicatorEncoder.fit(
        filter_splits(labelled, "train"), terms, NUMERIC_COLUMNS
    )
    encoded = storage.checkpoint(
        encoder.transform(labelled).select(KEY, *training_columns, "slots", "entries")
    )
    model = fit_sparse_logistic(
        filter_splits(encoded, "train"), KEY, encoder.width, penalty
    )
    for artifact in (encoder, model):
        artifact.save(spark, output.path("model"))
    predictions = output.write(
        "predictions",
        to_binary_predictions(model.predict(encoded), KEY, *training_columns),
    )
    output.report(
        slots=encoder.width,
        valid=compute_binary_metrics(filter_splits(predictions, "valid")),
    )
    return predictions


def top_feature_importance(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the top ``count`` features, ranked by normalized split gain in a boosted tree model."""
    encoder, model = _fit_on_all_features(
        ensure_parallelism(filter_by_source_file(read_census(spark, data_dir), "train"))
    )
    ranked = enumerate(get_top_features(model, encoder.spec.features, count), start=1)
    return small_table(
        spark,
        [(rank, *entry) for rank, entry in ranked],
        "rank int, feature string, importance double",
    )


def model_bundle_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save a model as a ``bundle`` and score the test file with both the original and the reloaded copy."""
    output = JobOutput(spark, "model_bundle_round_trip", output_dir)
    records = ensure_parallelism(read_census(spark, data_dir))
    encoder, model = _fit_on_all_features(filter_by_source_file(records, "train"))
    bundle = ModelBundle(
        MODEL_NAME, model, encoder, keys=[KEY], algorithm="boosted_trees"
    )
    bundle.save(spark, output.path("bundle"))
    loaded = ModelBundle.load(spark, output.path("bundle"))
    test_df = filter_by_source_file(records, "test")
    scores_before = bundle.score(test_df).select(
        KEY, col("score").alias("score_before")
    )
    scores_after = loaded.score(test_df).select(KEY, col("score").alias("score_after"))
    return scores_before.join(scores_after, KEY).withColumns(
        {"model_name": lit(loaded.name), "version": lit(loaded.version)}
    )


def fit_income_bundle(train_df: DataFrame, feature_count: int = 10) -> ModelBundle:
    """Fit boosted trees, refit on only the most important features, and bundle the result."""
    encoder, model = _fit_on_all_features(train_df)
    reduced_encoder = encoder.only(
        [
            name
            for name, _ in get_top_features(model, encoder.spec.features, feature_count)
        ]
    )
    reduced_model = fit_boosted_classifier(
        examples(reduced_encoder, train_df.withColumn("label", income_label())),
        KEY,
        boosting=BOOSTING,
    )
    return ModelBundle(
        MODEL_NAME,
        reduced_model,
        reduced_encoder,
        keys=["person_id", "snapshot_date"],
        algorithm="boosted_trees",
    )


def _fit_boosted(
    records: DataFrame, boosting: BoostingSettings = BOOSTING
) -> FitResult:
    labelled = ensure_parallelism(records).withColumns(
        {"split": _split_column(), "label": income_label()}
    )
    encoder = TabularEncoder.fit(
        filter_splits(labelled, "train"),
        build_census_spec(records, codes_as_numbers=True),
    )
    encoded = examples(encoder, labelled)
    model = fit_boosted_classifier(
        filter_splits(encoded, "train"), KEY, boosting=boosting
    )
    return FitResult(
        ModelBundle(BOOSTED, model, encoder, [KEY], "boosted_trees"), encoded
    )


def _fit_weighted(
    records: DataFrame, output: JobOutput, training: Training = WEIGHTED_TRAINING
) -> FitResult:
    spec = build_census_spec(records).without(*METADATA_COLUMNS)
    splits = ensure_parallelism(records).select(
        *spec.roles, _split_column().alias("split")
    )
    write_delimited(
        splits,
        output.claim("splits"),
        header=False,
        partition_by=["split"],
        mode="overwrite",
    )
    labelled = read_with_defaults(
        output.spark, output.path("splits"), spec, multiline=True
    ).withColumns({"label": income_label(), "weight": usable_weight(col(WEIGHT))})
    encoder, initial_network = tabular_network(
        filter_splits(labelled, "train"),
        spec,
        (32, 16),
        2,
        "null_or_empty",
        logarithms=NUMERIC_COLUMNS,
    )
    encoded = examples(encoder, labelled)
    run = fit_network(encoded, KEY, initial_network, training)
    return FitResult(
        ModelBundle(WEIGHTED, run.best, encoder, [KEY], "dense_network"), encoded, run
    )


def _fit_onehot(records: DataFrame, training: Training = ONEHOT_TRAINING) -> FitResult:
    labelled = ensure_parallelism(holdout_split(records, KEY, 0.2)).withColumn(
        "label", income_label()
    )
    encoder, initial_network = tabular_network(
        filter_splits(labelled, "train"),
        build_census_spec(records),
        (32,),
        classes=2,
        missing="none",
    )
    encoded = examples(encoder, labelled)
    run = fit_network(filter_splits(encoded, "train"), KEY, initial_network, training)
    return FitResult(
        ModelBundle(ONEHOT, run.best, encoder, [KEY], "dense_network"), encoded, run
    )


def _save_bundle_and_predictions(
    output: JobOutput, bundle: ModelBundle, predictions: DataFrame
) -> DataFrame:
    """Save the bundle and write the predictions concurrently."""
    save_bundle = partial(bundle.save, output.spark, output.path("bundle"))
    return run_concurrently(
        output.spark, partial(output.write, "predictions", predictions), save_bundle
    )[0]


def _fit_on_all_features(train_df: DataFrame) -> tuple[TabularEncoder, EstimatorModel]:
    encoder = TabularEncoder.fit(
        train_df, build_census_spec(train_df, codes_as_numbers=True)
    )
    encoded = examples(encoder, train_df.withColumn("label", income_label()))
    return encoder, fit_boosted_classifier(encoded, KEY, boosting=BOOSTING)


def _split_column() -> Column:
    return when(
        col("source_file") == "train", bernoulli_split_column(KEY, 0.85)
    ).otherwise("test")


JOBS = [
    income_boosted_classifier,
    income_weighted_network,
    income_onehot_network,
    train_income_models,
    weighted_logistic_fit,
    income_crossed_logistic,
    top_feature_importance,
    model_bundle_round_trip,
]
