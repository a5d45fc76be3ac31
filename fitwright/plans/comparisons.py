"""Experiments that train several variants of a network together and compare them on held-out data.

The variants in an experiment share one cached table and are trained in the same passes over it. When they use
different inputs, the table holds all of the features and each variant selects its own subset.
"""

from collections.abc import Callable, Mapping
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    greatest,
    lit,
    transform,
    zip_with,
)

from fitwright.functions.arrays import rescale_array
from fitwright.functions.columns import constant
from fitwright.models.network import Architecture, Network
from fitwright.models.tabular import tabular_network
from fitwright.models.training import Run, Training, train, build_training_shards
from fitwright.operators.categories import frequency_index
from fitwright.operators.embeddings import pool_embeddings, can_broadcast_vectors
from fitwright.operators.joins import union_splits
from fitwright.operators.metrics import compare_models
from fitwright.plans import census, garments, income, reviews
from fitwright.plans.reports import (
    to_binary_predictions,
    to_multiclass_predictions,
    compute_multiclass_metrics,
    filter_splits,
)
from fitwright.sources.tables import JobOutput, ensure_parallelism
from fitwright.storage import checkpoint

INCOME_HIDDEN_SIZES = (32,)
POOLING_TRAINING = Training(epochs=8, learning_rate=0.01, decay=0.9, weight_decay=0.001)


def income_encoding_comparison(
    spark: SparkSession, data_dir: str, max_tokens: int = 5
) -> DataFrame:
    """Rank ordinal, one-hot and capped one-hot encodings as inputs to the same income network."""
    census_df = ensure_parallelism(census.read_census(spark, data_dir))
    spec = census.build_census_spec(census_df)
    spec = spec.only([*spec.numeric, *spec.categorical])
    labelled_df = census_df.withColumns(
        {"split": col("source_file"), "label": census.income_label()}
    )
    encoder, _ = tabular_network(
        filter_splits(labelled_df, "train"), spec, INCOME_HIDDEN_SIZES, classes=2
    )
    capped_index = frequency_index(
        filter_splits(labelled_df, "train"), spec.categorical, max_tokens - 1
    )

    n_numeric = len(spec.numeric)
    n_categorical = len(spec.categorical)
    sizes = constant(encoder.code_counts[n_numeric:], "array<double>")
    ordinal = zip_with(
        F.slice("features", n_numeric + 1, n_categorical),
        sizes,
        lambda code, size: 2 * code / size - 1,
    )
    capped = transform("codes", lambda code: coalesce(code + 1.0, lit(0.0)))
    encoded_df = encoder.transform(capped_index.encode(labelled_df)).withColumn(
        "features", concat("features", ordinal, capped)
    )
    code_counts = (
        *encoder.code_counts,
        *[0] * n_categorical,
        *[max_tokens] * n_categorical,
    )

    def build_run(block: int) -> Run:
        input_indices = (
            *range(n_numeric),
            *range(
                n_numeric + block * n_categorical,
                n_numeric + (block + 1) * n_categorical,
            ),
        )
        architecture = Architecture(
            len(code_counts),
            INCOME_HIDDEN_SIZES,
            2,
            code_counts=code_counts,
            deep=input_indices,
        )
        return Run(Network.initial(architecture), income.ONEHOT_TRAINING)

    runs = {
        name: build_run(block)
        for block, name in enumerate(["one_hot", "ordinal", "capped_one_hot"])
    }
    return _rank_variants(_train_and_predict_variants(encoded_df, census.KEY, runs))


def whole_text_poolings(
    documents: DataFrame, key: str, vectors: DataFrame, width: int, stretches: int
) -> DataFrame:
    """Replace ``words`` with ``features``: the concatenated mean-, max- and segment-pooled word embeddings.

    Segment pooling averages each of ``stretches`` equal segments in order. Like a flattened sequence, it
    preserves word order, but does not truncate the text to a fixed length.
    """
    pooled_df = pool_embeddings(
        documents, "words", vectors, width, ("sum", "max", "stretch"), stretches
    )
    mean_vector = rescale_array(col("sum_vector"), greatest(F.size("words"), lit(1)))
    features = concat(mean_vector, "max_vector", "stretch_vector").alias("features")
    return pooled_df.select(key, *documents.drop(key, "words").columns, features)


def sentiment_pooling_comparison(
    spark: SparkSession, data_dir: str, stretches: int = 20
) -> DataFrame:
    """Rank mean, max and flattened segment pooling of full reviews as inputs to the same network."""
    labelled_df = reviews.read_labelled_reviews(spark, data_dir)
    width = reviews.VECTOR_WIDTH
    vectors_df = checkpoint(reviews.read_word_vectors(spark, data_dir))
    apply_pooling = partial(
        whole_text_poolings,
        key=reviews.KEY,
        vectors=vectors_df,
        width=width,
        stretches=stretches,
    )
    input_indices = range((2 + stretches) * width)
    blocks = {
        "mean": input_indices[:width],
        "max": input_indices[width : 2 * width],
        "flatten": input_indices[2 * width :],
    }

    def build_run(block: range) -> Run:
        architecture = Architecture(
            len(input_indices), (6,), 2, activation="tanh", deep=tuple(block)
        )
        return Run(Network.initial(architecture), POOLING_TRAINING)

    runs = {name: build_run(block) for name, block in blocks.items()}
    if can_broadcast_vectors(vectors_df, width):
        return _rank_variants(
            _train_and_predict_variants(
                labelled_df, reviews.KEY, runs, prepare=apply_pooling
            )
        )
    return _rank_variants(
        _train_and_predict_variants(apply_pooling(labelled_df), reviews.KEY, runs)
    )


def garment_network_comparison(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare a shallow, a deep and an L2-regularized deep garment network by test accuracy and log loss."""
    garments_df = garments.read_normalized_garments(
        spark, data_dir, JobOutput(spark, "garment_network_comparison", output_dir)
    )

    def build_run(hidden_sizes: tuple[int, ...], weight_decay: float = 0.0) -> Run:
        initial_network = Network.initial(
            Architecture(garments.NUM_PIXELS, hidden_sizes, garments.CLASSES)
        )
        return Run(
            initial_network, replace(garments.DENSE_TRAINING, weight_decay=weight_decay)
        )

    deep_sizes = (300, 50, 50)
    runs = {
        "shallow": build_run((100,)),
        "deep": build_run(deep_sizes),
        "deep_l2": build_run(deep_sizes, weight_decay=0.02),
    }
    return compute_multiclass_metrics(
        to_multiclass_predictions(
            _train_and_predict_variants(garments_df, garments.KEY, runs),
            "variant",
            "label",
        ),
        "variant",
    )


def _train_and_predict_variants(
    df: DataFrame,
    key: str,
    runs: Mapping[str, Run],
    prepare: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Train each ``variant`` on the training split and return its outputs on the test split.

    If ``prepare`` is given, features are computed on the fly, so they are neither materialized nor shuffled.
    """
    examples_df = (
        df if prepare else checkpoint(df.select(key, "split", "label", "features"))
    )
    train_df = filter_splits(examples_df, "train")
    test_df = filter_splits(examples_df, "test")
    first_run = next(iter(runs.values()))
    with build_training_shards(
        train_df,
        key,
        first_run.training,
        width=first_run.network.inputs,
        prepare=prepare,
    ) as shards:
        train(shards, list(runs.values()))
    test_df = prepare(test_df) if prepare else test_df
    for name, run in runs.items():
        test_df = run.best.predict(test_df).withColumnRenamed("output", name)
    outputs_df = checkpoint(test_df.select("label", *runs))
    return union_splits(
        "variant",
        **{name: outputs_df.select("label", col(name).alias("output")) for name in runs}
    )


def _rank_variants(outputs_df: DataFrame) -> DataFrame:
    return compare_models(
        to_binary_predictions(outputs_df, "variant", "label"), ["variant"]
    )


JOBS = [
    income_encoding_comparison,
    sentiment_pooling_comparison,
    garment_network_comparison,
]
