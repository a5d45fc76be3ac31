import math
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from fitwright import storage
from fitwright.models.network import Architecture, Network
from fitwright.models.shards import MIN_SHARDS_SETTING, Shards
from fitwright.models.training import (
    CheckpointStore,
    Run,
    Training,
    shuffle_block_batches,
    fit_network,
    resume_run,
    stretch_blocks,
    train,
    build_training_shards,
)
from tests.conftest import settings
from tests.support import collect_model_outputs

INITIAL_NETWORK = Network.initial(Architecture(2, (16,), 2))
FAST_TRAINING = Training(epochs=4, learning_rate=0.03, batch_size=6)


@pytest.fixture
def quadrants(random) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the features, labels and splits of an XOR dataset, which is not linearly separable."""
    features = random.normal(size=(800, 2))
    return (
        features,
        (features.prod(axis=1) > 0).astype(np.int32),
        np.array(["train", "train", "valid", "test"] * 200),
    )


def test_best_checkpoint_reproduces_recorded_validation_loss(
    spark, examples, quadrants, random, tmp_path
):
    features, labels, splits = quadrants
    df = examples(features, labels, split=splits)
    run = fit_network(
        df,
        "id",
        INITIAL_NETWORK,
        FAST_TRAINING,
        CheckpointStore(spark, str(tmp_path)).keep_if_best,
    )
    best_network, metrics = CheckpointStore(spark, str(tmp_path)).load_best()
    outputs = collect_model_outputs(best_network, df)
    unseen_features = random.normal(size=(20_000, 2))
    assert (
        best_network.forward(unseen_features)[-1].argmax(axis=1)
        == (unseen_features.prod(axis=1) > 0)
    ).mean() > 0.9
    assert metrics["valid_loss"] == pytest.approx(
        best_network.losses(outputs, labels)[splits == "valid"].mean(), abs=1e-5
    )
    losses = [epoch["valid_loss"] for epoch in run.history]
    improved_epochs = [
        f"epoch-{idx + 1:04d}"
        for idx, loss in enumerate(losses)
        if loss < min(losses[:idx], default=math.inf)
    ]
    assert (
        sorted(path.name.rpartition("-")[0] for path in tmp_path.glob("epoch-*"))
        == improved_epochs
    )


def test_interrupted_save_keeps_previous_best_and_load_rejects_mismatched_metadata(
    spark, tmp_path, monkeypatch
):
    checkpoints = CheckpointStore(spark, str(tmp_path), {"classes": ["a", "b"]})
    run = replay_metrics(
        Run(INITIAL_NETWORK, FAST_TRAINING, on_epoch=checkpoints.keep_if_best),
        "valid_loss",
        [9, 5],
    )
    original_write_bytes = storage.write_bytes

    def simulate_partial_write(spark, path: str, content: bytes) -> None:
        original_write_bytes(
            spark, path, content if path.endswith(".npz") else content[:5]
        )
        if not path.endswith(".npz"):
            raise InterruptedError

    monkeypatch.setattr(storage, "write_bytes", simulate_partial_write)
    with pytest.raises(InterruptedError):
        run.record(2, {"train_loss": 1.0, "valid_loss": 1.0})
    assert checkpoints.load_best()[1]["valid_loss"] == 5
    with pytest.raises(ValueError, match="other classes"):
        replace(checkpoints, facts={"classes": ["a", "c"]}).load_best()
    with pytest.raises(ValueError, match="layer sizes"):
        checkpoints.load_best(Architecture(2, (8,), 2))


@pytest.mark.parametrize("size", [40, 100_000])
def test_batches_have_requested_size_and_cover_each_row_once(size):
    training = Training(batch_size=32)
    zeros = np.zeros(size, int)
    shard = pa.record_batch(
        {"id": np.arange(size), "shard": zeros, "fold": zeros, "weight": zeros + 1}
    )
    block_indices, blocks = zip(*stretch_blocks(training, None, shard))
    batches = [
        block["id"][batch]
        for block in blocks
        for batch in shuffle_block_batches(block, block["fold"] == 0, training, 0)
    ]
    assert {len(batch) for batch in batches[:-1]} == {32} and sorted(
        np.concatenate(batches)
    ) == list(range(size))
    assert (
        block_indices == tuple(range(-(-size // 8192)))
        and np.ptp(blocks[0]["id"]) > 0.9 * size
    )


@pytest.mark.parametrize("rows", [100, 800])
def test_epoch_transfers_each_row_to_python_at_most_twice(
    spark, examples, random, monkeypatch, rows
):
    transferred_rows = spark.sparkContext.accumulator(0)
    original_total = Shards.total

    def counting_total(shards: Shards, term) -> np.ndarray:
        return original_total(
            shards,
            lambda arrays: transferred_rows.add(len(arrays["label"])) or term(arrays),
        )

    monkeypatch.setattr(Shards, "total", counting_total)
    df = examples(
        random.normal(size=(rows, 2)), np.arange(rows) % 2, split=np.full(rows, "train")
    )
    fit_network(
        df, "id", INITIAL_NETWORK, Training(epochs=1, batch_size=4, local_steps=5)
    )
    final_eval_rows = rows
    assert rows < transferred_rows.value - final_eval_rows < 2 * rows


def test_adam_moments_persist_across_averaging_rounds(spark, examples):
    features = np.tile([0.5, -1.0], (24, 1))
    labels = np.ones(24, int)
    zero_lr_training = Training(
        epochs=2, learning_rate=0.0, batch_size=4, local_steps=2
    )
    with settings(spark, {MIN_SHARDS_SETTING: "1"}):
        run = fit_network(
            examples(features, labels, split=np.full(24, "train")),
            "id",
            INITIAL_NETWORK,
            zero_lr_training,
        )
    _, gradient = INITIAL_NETWORK.gradient(features[:1], labels[:1], np.ones(1))
    np.testing.assert_allclose(
        run.optimizer,
        [*(1 - 0.9**12) * gradient, *(1 - 0.999**12) * gradient**2, 12],
        rtol=1e-4,
    )


def test_long_epochs_run_multiple_averaging_rounds(examples, quadrants, monkeypatch):
    features, labels, splits = quadrants
    updates, original_advance = [], Run.advance
    monkeypatch.setattr(
        Run,
        "advance",
        lambda run, update: (updates.append(update), original_advance(run, update)),
    )
    training = replace(FAST_TRAINING, epochs=2, batch_size=8, local_steps=5)
    run = fit_network(
        examples(features, labels, split=splits), "id", INITIAL_NETWORK, training
    )
    assert (
        len(run.history) == 2
        and len(updates) == 2 * 3
        and all(update.any() for update in updates)
    )


def test_zero_weight_labels_test_rows_and_partitioning_do_not_affect_training(
    examples, quadrants
):
    features, labels, splits = quadrants
    weights = np.arange(800) % 5 * 1.0
    flipped_labels = np.where((weights == 0) | (splits == "test"), 1 - labels, labels)
    baseline_run = fit_network(
        examples(features, labels, split=splits, weight=weights),
        "id",
        INITIAL_NETWORK,
        FAST_TRAINING,
    )
    perturbed_run = fit_network(
        examples(features, flipped_labels, split=splits, weight=weights).repartition(3),
        "id",
        INITIAL_NETWORK,
        FAST_TRAINING,
    )
    np.testing.assert_array_equal(baseline_run.best.weights, perturbed_run.best.weights)


def replay_metrics(run: Run, metric_name: str, values: list[float]) -> Run:
    for epoch, value in enumerate(values):
        if not run.finished:
            run.record(
                epoch,
                {
                    "train_loss": 1.0,
                    "valid_loss": None,
                    "valid_pr_area": None,
                    metric_name: value,
                },
            )
    return run


def test_patience_counts_epochs_without_strict_improvement():
    run = replay_metrics(
        Run(INITIAL_NETWORK, Training(patience=2)), "valid_loss", [0.1, 5, 4, 4, 6, 1]
    )
    assert (run.best_epoch, len(run.history)) == (2, 4)


def test_best_epoch_maximizes_pr_auc():
    run = replay_metrics(
        Run(INITIAL_NETWORK, Training(monitor="valid_pr_area")),
        "valid_pr_area",
        [0, 0.2, 0.6, 0.5],
    )
    assert run.best_epoch == 2


def test_resumed_run_keeps_saved_weights_if_loss_does_not_improve():
    assert (
        replay_metrics(
            resume_run(INITIAL_NETWORK, Training()), "train_loss", [1, 2, 3]
        ).best_epoch
        == 0
    )


def test_divergence_stops_run_at_last_good_epoch():
    run = replay_metrics(
        Run(INITIAL_NETWORK, Training()), "train_loss", [9, 5, math.nan, 1]
    )
    assert run.finished and run.best_epoch == 1


def test_adam_moments_for_zero_inputs_never_become_subnormal(examples, random):
    features = np.column_stack([random.normal(size=80), np.zeros(80)])
    run = Run(INITIAL_NETWORK, Training(epochs=1, batch_size=4))
    run.optimizer[:-1] = np.finfo(np.float32).tiny
    with build_training_shards(
        examples(features, np.arange(80) % 2), "id", run.training
    ) as shards:
        train(shards, [run])
    moments = np.abs(run.optimizer)
    assert (moments == 0).any() and moments[moments > 0].min() >= np.finfo(
        np.float32
    ).tiny


def test_batched_runs_match_individual_runs(examples, quadrants):
    configs = [
        replace(FAST_TRAINING, epochs=1, learning_rate=rate)
        for rate in (0.01, 0.02, 0.03)
    ]
    batched_runs, individual_runs = (
        [Run(INITIAL_NETWORK, training) for training in configs] for _ in range(2)
    )
    with build_training_shards(examples(*quadrants[:2]), "id", FAST_TRAINING) as shards:
        for runs in (batched_runs, *[[run] for run in individual_runs]):
            train(shards, runs)
    np.testing.assert_array_equal(
        [run.best.weights for run in batched_runs],
        [run.best.weights for run in individual_runs],
    )
