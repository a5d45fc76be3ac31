import json
import re

import numpy as np
import onnxruntime
import pandas as pd
import pytest

from fitwright.models import network
from fitwright.models.network import Architecture, Network
from fitwright.plans import photos
from tests import plain_images
from tests.onnx_graphs import build_flatten_graph
from tests.support import (
    accuracy,
    assert_class_probabilities,
    derive_data_dir,
    load_rows,
)


@pytest.fixture(scope="module")
def whole(data_dir) -> dict[int, dict]:
    return {
        row["photo_id"]: row
        for row in load_rows(data_dir, "photos")
        if re.fullmatch(r"(train|val)/[^/]+/[^/]+\.rgb", row["file_path"])
        and row["pixels"]
        and len(row["pixels"]) == (row["height"] or 0) * (row["width"] or 0) * 3
    }


def test_resize_and_mean_centering(spark, data_dir, whole, tmp_path):
    rows = photos.photo_resize_center(spark, data_dir, str(tmp_path), side=5).collect()
    assert sorted(row.photo_id for row in rows) == sorted(whole)
    assert len(pd.read_parquet(tmp_path / "quarantine")) == len(
        load_rows(data_dir, "photos")
    ) - len(whole)
    for row in rows:
        expected = plain_images.resize_bilinear(
            plain_images.decode(whole[row.photo_id]), 5
        )
        np.testing.assert_allclose(row.unit_rgb, expected.ravel() / 255, atol=1e-12)
        np.testing.assert_allclose(
            row.centered_bgr,
            (expected[..., ::-1] - [103.939, 116.779, 123.68]).ravel(),
            atol=1e-9,
        )


def test_each_training_photo_gets_three_independent_augmentations(
    spark, data_dir, whole, tmp_path
):
    augmented = photos.photo_augmentation(spark, data_dir, str(tmp_path)).toPandas()
    stored = pd.read_parquet(tmp_path / "augmented")
    assert stored.class_name.tolist() == [
        whole[photo_id]["file_path"].split("/")[1] for photo_id in stored.photo_id
    ]
    train_ids = [
        photo_id
        for photo_id, row in whole.items()
        if row["file_path"].startswith("train/")
    ]
    assert sorted(zip(augmented.photo_id, augmented.copy_no)) == sorted(
        (photo_id, copy_no) for photo_id in train_ids for copy_no in (1, 2, 3)
    )
    normalized_params = pd.DataFrame(
        [
            augmented.angle / 90 + 0.5,
            augmented.zoom_x - 0.5,
            augmented.zoom_y - 0.5,
            augmented.flipped * 1.0,
        ]
    ).T
    assert (
        normalized_params.stack().between(0, 1).all()
        and (normalized_params.mean() - 0.5).abs().max() < 0.08
    )
    assert (normalized_params.corr() - np.eye(4)).abs().max().max() < 0.2
    for row in augmented.to_dict("records"):
        expected = plain_images.augmented(
            plain_images.decode(whole[row["photo_id"]]), row
        )
        np.testing.assert_allclose(plain_images.decode(row), expected, atol=0.501)


def test_classifier_is_saved_with_class_names(spark, data_dir, whole, tmp_path):
    predictions = photos.photo_classifier_training(
        spark, data_dir, str(tmp_path)
    ).toPandas()
    classes = json.loads((tmp_path / "model" / "classes.json").read_text())
    assert classes == sorted({row["file_path"].split("/")[1] for row in whole.values()})
    for photo_id, label in zip(predictions.photo_id, predictions.label):
        assert whole[photo_id]["file_path"].startswith(f"val/{classes[label]}/")
    assert_class_probabilities(predictions, len(classes))
    assert accuracy(predictions) >= 0.75


def test_transfer_learning_keeps_backbone_frozen(spark, data_dir, tmp_path):
    backbone = Network.initial(Architecture(8 * 8 * 3, (64,), 3, activation="tanh"))
    backbone.save(spark, str(tmp_path / "backbone"))
    predictions = photos.photo_transfer_learning(
        spark, data_dir, str(tmp_path / "backbone"), str(tmp_path)
    ).toPandas()
    np.testing.assert_equal(
        Network.load(spark, str(tmp_path / "model")).layers[0], backbone.layers[0]
    )
    assert accuracy(predictions) >= 0.75


def test_transfer_learning_accepts_onnx_backbone(spark, data_dir, tmp_path):
    (tmp_path / "backbone.onnx").write_bytes(build_flatten_graph((4, 4, 3)))
    predictions = photos.photo_transfer_learning(
        spark, data_dir, str(tmp_path / "backbone.onnx"), str(tmp_path)
    )
    assert accuracy(predictions.toPandas()) >= 0.75
    assert {"model.onnx", "linear.json", "classes.json"} <= {
        path.name for path in (tmp_path / "model").iterdir()
    }


def test_written_features_match_pretrained_network_output(
    spark, data_dir, whole, tmp_path
):
    predictions = photos.photo_transfer_learning(
        spark, data_dir, output_dir=str(tmp_path)
    ).toPandas()
    assert_class_probabilities(predictions, 5)
    assert accuracy(predictions) >= 0.75
    [onnx_model] = [
        row["content"]
        for row in load_rows(data_dir, "model_files")
        if row["file_name"].endswith(".onnx")
    ]
    session = onnxruntime.InferenceSession(onnx_model)
    features = pd.read_parquet(tmp_path / "features")
    assert (
        sorted(features.photo_id) == sorted(whole)
        and (tmp_path / "model" / "model.onnx").read_bytes() == onnx_model
    )
    for row in features[:2].itertuples():
        image = (
            plain_images.resize_bilinear(plain_images.decode(whole[row.photo_id]), 224)
            / 255
        )
        np.testing.assert_allclose(
            row.features,
            session.run(None, {"image": np.float32([image])})[0][0],
            atol=1e-4,
        )


def test_training_resumes_from_epoch_with_lowest_validation_loss(
    spark, data_dir, tmp_path
):
    scored = (
        photos.photo_resume_training(spark, data_dir, str(tmp_path))
        .toPandas()
        .sort_values("photo_id")
    )
    assert_class_probabilities(scored, 5)
    epochs = dict(list(scored.groupby(["stage", "epoch_no"])))
    assert list(epochs) == [("first", epoch) for epoch in (1, 2, 3)] + [
        ("resumed", epoch) for epoch in range(4)
    ]
    probabilities = {
        key: np.stack(group.probabilities) for key, group in epochs.items()
    }
    labels = epochs["first", 1].label
    best_epoch = min(
        (1, 2, 3),
        key=lambda epoch: -np.log(
            probabilities["first", epoch][range(len(labels)), labels]
        ).mean(),
    )
    np.testing.assert_allclose(
        probabilities["resumed", 0], probabilities["first", best_epoch], atol=1e-9
    )
    assert all(
        np.abs(
            probabilities["resumed", epoch + 1] - probabilities["resumed", epoch]
        ).max()
        > 1e-4
        for epoch in range(3)
    )
    assert max(accuracy(epochs["resumed", epoch]) for epoch in (1, 2, 3)) >= 0.75
    renamed_classes_sql = "SELECT * REPLACE (regexp_replace(file_path, '/', '/wild ') AS file_path) FROM photos"
    with pytest.raises(ValueError, match="other classes"):
        photos.continue_photo_training(
            spark,
            derive_data_dir(data_dir, tmp_path, photos=renamed_classes_sql),
            f"{tmp_path}/checkpoints",
        )


def test_training_limits_arrow_batch_size_for_large_partition(
    spark, table, tmp_path, monkeypatch
):
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    original_map_vectors = network.map_vectors
    original_value = spark.conf.get(conf_key, None)
    oversized_batches = spark.sparkContext.accumulator(0)

    def counting_map_vectors(vectors, function):
        return original_map_vectors(
            vectors,
            lambda batch: oversized_batches.add(int(batch.nbytes > 2 * 2**20))
            or function(batch),
        )

    monkeypatch.setattr(network, "map_vectors", counting_map_vectors)
    splits = ["train"] * 4 + ["val"] * 500 * spark.sparkContext.defaultParallelism
    single_pixel_photos = [
        (i, f"{split}/{'ab'[i % 2]}/{i}.rgb", 1, 1, b"abc")
        for i, split in enumerate(splits)
    ]
    photos_df = table(
        single_pixel_photos,
        "photo_id long, file_path string, height int, width int, pixels binary",
    )
    photos_df.coalesce(1).write.parquet(str(tmp_path / "photos.parquet"))
    scored = photos.start_photo_training(
        spark, str(tmp_path), str(tmp_path / "checkpoints"), epochs=1
    )
    assert scored.count() == splits.count("val") and oversized_batches.value == 0
    assert spark.conf.get(conf_key, None) == original_value
