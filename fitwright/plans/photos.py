"""Resizing, augmentation and classification jobs for flower photos stored in one folder per class."""

import math
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from fitwright import storage
from fitwright.functions.arrays import rescale_array
from fitwright.functions.draws import random_bits
from fitwright.models.inference import OnnxModel, batch_infer, load_inference_model
from fitwright.models.linear import fit_softmax
from fitwright.models.network import Architecture, Network
from fitwright.models.training import CheckpointStore, Run, Training, fit_network
from fitwright.operators.images import (
    CHANNELS,
    augment_images,
    center_bgr,
    has_valid_pixel_buffer,
    resize_images,
    build_resized_tensors,
)
from fitwright.operators.joins import collect_if_small, lookup_join, union_splits
from fitwright.plans.reports import (
    to_multiclass_predictions,
    compute_multiclass_metrics,
    filter_splits,
)
from fitwright.session import short_batches
from fitwright.sources.folders import build_class_index, is_class_path, path_part
from fitwright.sources.tables import (
    JobOutput,
    read_table,
    ensure_parallelism,
    read_model_file,
)

KEY = "photo_id"
FOLDERS, SUFFIX = ["train", "val"], ".rgb"
IMAGE_SIZE = 16
PRETRAINED_BACKBONE = "photo_features.onnx"

TRAINING = Training(epochs=12, learning_rate=0.001, decay=0.9, batch_size=32)


def read_valid_photos(
    spark: SparkSession, data_dir: str, output: JobOutput | None = None
) -> DataFrame:
    """Read photos with a valid class folder path and pixel buffer, adding ``split`` and ``class_name``.

    If ``output`` is given, invalid photos are written to ``quarantine``.
    """
    photos = read_table(spark, data_dir, "photos")
    is_valid = is_class_path(FOLDERS, SUFFIX) & has_valid_pixel_buffer()
    if output:
        output.write("quarantine", photos.where(~is_valid))
    split = when(path_part(1) == "train", "train").otherwise("valid")
    return ensure_parallelism(photos.where(is_valid)).withColumns(
        {"split": split, "class_name": path_part(2)}
    )


def with_normalized_pixels(photos: DataFrame, side: int = IMAGE_SIZE) -> DataFrame:
    """Replace the pixels with ``features``: the photo resized to ``side`` x ``side`` and normalized to [0, 1]."""
    return resize_images(photos, side, side, "features", divisor=255.0)


def photo_resize_center(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    side: int = IMAGE_SIZE,
) -> DataFrame:
    """Resize photos to ``side`` x ``side`` and return both RGB normalized to [0, 1] and mean-centered BGR."""
    photos = read_valid_photos(
        spark, data_dir, JobOutput(spark, "photo_resize_center", output_dir)
    )
    resized = resize_images(
        photos.select(KEY, "height", "width", "pixels"), side, side, "rgb"
    )
    rgb = col("rgb")
    return resized.select(
        KEY,
        rescale_array(rgb, 255.0).alias("unit_rgb"),
        center_bgr(rgb).alias("centered_bgr"),
    )


def photo_augmentation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, copies: int = 3
) -> DataFrame:
    """Write rotated, zoomed and flipped copies of each training photo, with their class and sampled parameters."""
    output = JobOutput(spark, "photo_augmentation", output_dir)
    augmented = augment_images(
        filter_splits(read_valid_photos(spark, data_dir), "train"), KEY, copies
    )
    columns = [
        KEY,
        "copy_no",
        "angle",
        "zoom_x",
        "zoom_y",
        "flipped",
        "height",
        "width",
        "pixels",
    ]
    return output.write("augmented", augmented.select(*columns, "class_name")).select(
        *columns
    )


def photo_classifier_training(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    copies: int = 3,
    training: Training = TRAINING,
) -> DataFrame:
    """Train a network on the training photos and their augmented copies, and score the validation split.

    Each epoch that improves validation loss is saved to ``checkpoints``. The best network is saved to ``model``
    with its class names.
    """
    output = JobOutput(spark, "photo_classifier_training", output_dir)
    examples, class_names = _build_training_examples(spark, data_dir, output, copies)
    checkpoints = CheckpointStore(
        spark, output.path("checkpoints"), {"classes": class_names}
    )
    with short_batches(spark):
        run = fit_network(
            examples,
            "example",
            Network.initial(_build_architecture(class_names)),
            training,
            checkpoints.keep_if_best,
        )
        run.best.save(spark, output.path("model"))
        scored = run.best.predict(filter_splits(examples, "valid"))
        return _write_validation_results(
            output, scored, class_names, epochs=run.history, best_epoch=run.best_epoch
        )


def start_photo_training(
    spark: SparkSession,
    data_dir: str,
    checkpoint_dir: str,
    output_dir: str | None = None,
    epochs: int = 3,
) -> DataFrame:
    """Train the photo classifier, checkpointing when validation loss improves, and score ``val`` for every epoch."""
    return _train_stage(
        JobOutput(spark, "start_photo_training", output_dir),
        data_dir,
        checkpoint_dir,
        epochs,
        False,
    )


def continue_photo_training(
    spark: SparkSession,
    data_dir: str,
    checkpoint_dir: str,
    output_dir: str | None = None,
    epochs: int = 3,
) -> DataFrame:
    """Resume training from the best checkpoint, which counts as epoch 0, and score ``val`` for every epoch.

    A checkpoint with different classes or layer sizes is rejected. The best checkpoint is superseded only when
    validation loss improves.
    """
    return _train_stage(
        JobOutput(spark, "continue_photo_training", output_dir),
        data_dir,
        checkpoint_dir,
        epochs,
        True,
    )


def photo_resume_training(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, epochs: int = 3
) -> DataFrame:
    """Train the photo classifier in two stages, ``first`` and ``resumed``, which share only the saved checkpoint."""
    output = JobOutput(spark, "photo_resume_training", output_dir)
    first_stage = start_photo_training(
        spark, data_dir, output.path("checkpoints"), output.path("first"), epochs
    )
    resumed_stage = continue_photo_training(
        spark, data_dir, output.path("checkpoints"), output.path("resumed"), epochs
    )
    return union_splits("stage", first=first_stage, resumed=resumed_stage).select(
        "stage", *first_stage.columns
    )


def photo_transfer_learning(
    spark: SparkSession,
    data_dir: str,
    backbone_path: str | None = None,
    output_dir: str | None = None,
    penalty: float = 0.001,
) -> DataFrame:
    """Embed all photos with a frozen backbone, fit a softmax head on the embeddings and score the validation split.

    The backbone is an ONNX file or a saved network that takes square, channels-last RGB images in [0, 1]. It defaults
    to the pretrained model in ``model_files`` and is exported to ``model`` with the new head and the class names.
    """
    output = JobOutput(spark, "photo_transfer_learning", output_dir)
    if backbone_path:
        backbone = load_inference_model(spark, backbone_path)
    else:
        backbone = OnnxModel.of(read_model_file(spark, data_dir, PRETRAINED_BACKBONE))
    photos, class_names = _read_labelled_photos(spark, data_dir, output)
    side = math.isqrt(backbone.inputs // CHANNELS)
    embeddings = batch_infer(
        photos, backbone, build_resized_tensors(side, side, divisor=255.0)
    )
    examples = output.write(
        "features",
        embeddings.select(KEY, "split", "label", col("embedding").alias("features")),
    )
    head = fit_softmax(filter_splits(examples, "train"), KEY, len(class_names), penalty)
    backbone.save(spark, output.path("model"))
    head.save(spark, output.path("model"))
    return _write_validation_results(
        output, head.predict(filter_splits(examples, "valid")), class_names
    )


def _read_labelled_photos(
    spark: SparkSession, data_dir: str, output: JobOutput
) -> tuple[DataFrame, list[str]]:
    """Return the valid photos with their ``label``, and the class names in label order."""
    photos = read_valid_photos(spark, data_dir, output)
    class_index = build_class_index(photos)
    class_table = collect_if_small(class_index)
    if class_table is None:
        raise ValueError("There are too many class folders for one classifier.")
    return (
        lookup_join(photos, class_index, ["class_name"]),
        class_table.sort_by("label")["class_name"].to_pylist(),
    )


def _build_training_examples(
    spark: SparkSession, data_dir: str, output: JobOutput, copies: int = 3
) -> tuple[DataFrame, list[str]]:
    """Return labelled feature vectors, including augmented copies of the training photos, and the class names."""
    photos, class_names = _read_labelled_photos(spark, data_dir, output)
    augmented = augment_images(
        photos,
        KEY,
        when(col("split") == "train", copies).otherwise(0),
        keep_original=True,
    )
    examples = with_normalized_pixels(augmented).withColumn(
        "example", random_bits(KEY, "copy_no")
    )
    with short_batches(spark):
        return storage.checkpoint(examples), class_names


def _build_architecture(class_names: list[str]) -> Architecture:
    return Architecture(IMAGE_SIZE * IMAGE_SIZE * CHANNELS, (64,), len(class_names))


def _train_stage(
    output: JobOutput, data_dir: str, checkpoint_dir: str, epochs: int, resume: bool
) -> DataFrame:
    examples, class_names = _build_training_examples(output.spark, data_dir, output)
    checkpoints = CheckpointStore(
        output.spark, checkpoint_dir, {"classes": class_names}
    )
    networks_by_epoch = {}
    initial_network = Network.initial(_build_architecture(class_names))
    training = replace(TRAINING, epochs=epochs)
    if resume:
        initial_network, checkpoint_metrics = checkpoints.load_best(
            expected=initial_network.architecture
        )
        training = replace(
            training,
            learning_rate=training.rate_at(checkpoint_metrics["epoch"]),
            seed=training.seed + 1,
        )

    def on_epoch_end(run: Run) -> None:
        checkpoints.keep_if_best(run)
        networks_by_epoch[str(run.history[-1]["epoch"])] = run.network

    with short_batches(output.spark):
        run = fit_network(
            examples,
            "example",
            initial_network,
            training,
            on_epoch_end,
            first_epoch=0 if resume else 1,
        )
        scored_by_epoch = {
            epoch: network.predict(filter_splits(examples, "valid"))
            for epoch, network in networks_by_epoch.items()
        }
        scored = union_splits("epoch_no", **scored_by_epoch).withColumn(
            "epoch_no", col("epoch_no").cast("int")
        )
        predictions = output.write(
            "predictions", to_multiclass_predictions(scored, "epoch_no", KEY, "label")
        )
    output.report(
        epochs=run.history,
        best_epoch=run.best_epoch,
        valid=compute_multiclass_metrics(predictions, "epoch_no"),
    )
    return predictions


def _write_validation_results(
    output: JobOutput, scored: DataFrame, class_names: list[str], **extra_metrics
) -> DataFrame:
    """Save the class names alongside the model, write the predictions and report validation metrics."""
    storage.write_json(output.spark, output.path("model/classes.json"), class_names)
    predictions = output.write(
        "predictions", to_multiclass_predictions(scored, KEY, "label")
    )
    output.report(valid=compute_multiclass_metrics(predictions), **extra_metrics)
    return predictions


JOBS = [
    photo_resize_center,
    photo_augmentation,
    photo_classifier_training,
    start_photo_training,
    continue_photo_training,
    photo_resume_training,
    photo_transfer_learning,
]
