"""Preprocessing and classification jobs for 28 x 28 grayscale images of ten garment classes."""

from dataclasses import replace
from fractions import Fraction

from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_max, col, get

from fitwright.functions.arrays import rescale_array, reshape_array
from fitwright.functions.draws import DEFAULT_SEED
from fitwright.models.estimators import TOLERANCE
from fitwright.models.linear import fit_softmax
from fitwright.models.network import Architecture, Network
from fitwright.models.search import mean_error, search_estimators
from fitwright.models.training import (
    Run,
    Training,
    fit_network,
    resume_run,
    train,
    build_training_shards,
)
from fitwright.models.trees import BoostingSettings, fit_boosted_classifier
from fitwright.operators.joins import union_splits
from fitwright.operators.prepare import filter_population
from fitwright.operators.splits import exact_split, assign_kfold
from fitwright.plans.example_lines import (
    GARMENT_LINE_FORMAT,
    KEY,
    read_examples,
    with_validation_split,
)
from fitwright.plans.reports import (
    to_binary_predictions,
    compute_binary_metrics,
    to_multiclass_predictions,
    compute_multiclass_metrics,
    filter_splits,
)
from fitwright.sources.tables import JobOutput, small_table
from fitwright.storage import unique_name

CLASSES, SIDE = 10, 28
NUM_PIXELS = SIDE * SIDE
VALIDATION_FRACTION = Fraction(1, 12)

BOOSTING = BoostingSettings(
    trees=12, depth=3, min_leaf_rows=5, bins=16, feature_share=0.2
)
DENSE_TRAINING = Training(epochs=8, learning_rate=0.001, decay=0.85, batch_size=32)
ATTENTION_TRAINING = Training(epochs=4, learning_rate=0.002, decay=0.85, batch_size=32)


def read_normalized_garments(
    spark: SparkSession, data_dir: str, output: JobOutput
) -> DataFrame:
    """Read the valid garment examples, with pixels normalized to [0, 1] in ``features``."""
    garments = read_examples(spark, data_dir, GARMENT_LINE_FORMAT, output)
    return garments.withColumn("features", rescale_array(col("features"), 255.0))


def garment_tensor_prep(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Normalize pixels to [0, 1] and reshape them into images. The written ``tensors`` also have a channel axis."""
    output = JobOutput(spark, "garment_tensor_prep", output_dir)
    examples = with_validation_split(
        read_examples(spark, data_dir, GARMENT_LINE_FORMAT, output),
        VALIDATION_FRACTION,
        "valid",
        "train",
    )

    def to_tensors(df: DataFrame, *shape: int) -> DataFrame:
        image = reshape_array(rescale_array(col("features"), 255.0), shape)
        return df.select(KEY, "split", "label", image.alias("image"))

    # The partitioned write needs rows sorted by split. Sort first, as raw pixels are 1/16 the size of the tensors.
    output.write(
        "tensors",
        to_tensors(examples.sortWithinPartitions("split"), SIDE, SIDE, 1),
        partition_by=["split"],
    )
    return to_tensors(examples, SIDE, SIDE)


def garment_softmax_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    penalty: float = 0.02,
) -> DataFrame:
    """Fit softmax regression on the pixels of the training file, and score the test file."""
    output = JobOutput(spark, "garment_softmax_classifier", output_dir)
    examples = read_normalized_garments(spark, data_dir, output)
    model = fit_softmax(filter_splits(examples, "train"), KEY, CLASSES, penalty)
    predictions = output.write(
        "predictions",
        to_multiclass_predictions(
            model.predict(filter_splits(examples, "test")), KEY, "label"
        ),
    )
    output.report(test=compute_multiclass_metrics(predictions))
    return predictions


def garment_dense_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    training: Training = DENSE_TRAINING,
) -> DataFrame:
    """Train a dense network on the pixels, holding out the first twelfth of the training file for validation."""
    output = JobOutput(spark, "garment_dense_classifier", output_dir)
    examples = with_validation_split(
        read_normalized_garments(spark, data_dir, output),
        VALIDATION_FRACTION,
        "valid",
        "train",
    )
    run = fit_network(
        examples,
        KEY,
        Network.initial(Architecture(NUM_PIXELS, (300, 100), CLASSES)),
        training,
    )
    scored = to_multiclass_predictions(
        run.best.predict(filter_splits(examples, "valid", "test")),
        KEY,
        "split",
        "label",
    )
    predictions = output.write("predictions", scored)
    output.report(
        epochs=run.history, splits=compute_multiclass_metrics(predictions, "split")
    )
    return predictions.withColumn("confidence", array_max("probabilities")).drop(
        "probabilities"
    )


def garment_two_class_boosting(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    boosting: BoostingSettings = BOOSTING,
) -> DataFrame:
    """Train boosted trees on raw pixels to classify classes 0 and 1, with a random 20% test split."""
    output = JobOutput(spark, "garment_two_class_boosting", output_dir)
    garments = filter_population(
        read_examples(spark, data_dir, GARMENT_LINE_FORMAT, output),
        [KEY],
        "label",
        [0, 1],
    )
    examples = exact_split(garments, KEY, 0.2)
    model = fit_boosted_classifier(
        filter_splits(examples, "train"), KEY, boosting=boosting
    )
    predictions = output.write(
        "predictions",
        to_binary_predictions(model.predict(examples), KEY, "split", "label"),
    )
    output.report(test=compute_binary_metrics(filter_splits(predictions, "test")))
    return predictions


def garment_family_search(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, folds: int = 3
) -> DataFrame:
    """Cross-validate several classifier families on the training file, then save and evaluate the best model."""
    output = JobOutput(spark, "garment_family_search", output_dir)
    examples = read_normalized_garments(spark, data_dir, output)
    estimators = {
        "random_forest": RandomForestClassifier(
            numTrees=15, maxDepth=7, maxBins=8, seed=DEFAULT_SEED
        ),
        "single_tree": DecisionTreeClassifier(
            maxDepth=10, maxBins=8, minInstancesPerNode=3, seed=DEFAULT_SEED
        ),
        "softmax": LogisticRegression(
            family="multinomial", regParam=0.2, tol=TOLERANCE
        ),
    }
    result = search_estimators(
        assign_kfold(filter_splits(examples, "train"), KEY, folds),
        KEY,
        estimators,
        folds,
        CLASSES,
    )
    model_dir = output.path(unique_name("model"))
    result.model.save(spark, model_dir)
    output.report(chosen=result.chosen, model_dir=model_dir)
    test_metrics = compute_multiclass_metrics(
        to_multiclass_predictions(
            result.model.predict(filter_splits(examples, "test")), "label"
        )
    ).first()
    summary_rows = [
        (
            name,
            1 - mean_error(errors),
            name == result.chosen,
            test_metrics.accuracy if name == result.chosen else None,
        )
        for name, errors in result.fold_errors.items()
    ]
    return small_table(
        spark,
        summary_rows,
        "candidate string, cv_accuracy double, chosen boolean, test_accuracy double",
    )


def garment_resume_training(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    training: Training = ATTENTION_TRAINING,
) -> DataFrame:
    """Train and save a network, resume training from the saved model, and reuse its hidden layers with a new head.

    Every example is scored at each ``stage``: ``saved``, ``reloaded``, ``resumed`` and ``new_head``.
    """
    output = JobOutput(spark, "garment_resume_training", output_dir)
    examples = read_normalized_garments(spark, data_dir, output)
    architecture = Architecture(NUM_PIXELS, (64, 32), CLASSES)
    with build_training_shards(
        filter_splits(examples, "train"), KEY, training
    ) as shards:
        initial_run = Run(Network.initial(architecture), training)
        train(shards, [initial_run])
        initial_run.best.save(spark, output.path("model"))

        reloaded = Network.load(spark, output.path("model"), expected=architecture)
        reseeded_training = replace(training, seed=training.seed + 1)
        resumed_run = resume_run(
            reloaded,
            replace(reseeded_training, learning_rate=training.rate_at(training.epochs)),
        )
        new_head_run = Run(
            reloaded.with_new_head(CLASSES, seed=reseeded_training.seed),
            reseeded_training,
        )
        train(shards, [resumed_run, new_head_run])
    networks = {
        "saved": initial_run.best,
        "reloaded": reloaded,
        "resumed": resumed_run.best,
        "new_head": new_head_run.best,
    }
    scored = union_splits(
        "stage",
        **{stage: network.predict(examples) for stage, network in networks.items()}
    )
    predictions = to_multiclass_predictions(scored, "stage", KEY, "label")
    return predictions.withColumn(
        "label_probability", get("probabilities", "label")
    ).drop("probabilities")


JOBS = [
    garment_tensor_prep,
    garment_softmax_classifier,
    garment_dense_classifier,
    garment_two_class_boosting,
    garment_family_search,
    garment_resume_training,
]
