"""Data-parallel training of dense networks.

Each shard is shuffled and split into blocks once. In each sync round, every shard starts from the same state and runs
mini-batch Adam over one block. The weights and Adam moments are then averaged, weighted by sample weight (Zinkevich et
al., 2010; McMahan et al., 2017). A round is one Spark job that transfers only that state, and the block order is
reshuffled every epoch. The first job of an epoch also evaluates all rows, so each row is passed to Python a fixed
number of times per epoch, regardless of shard size. One job can train any number of networks, so a hyperparameter
search needs no extra passes over the data.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass, field
from functools import partial
from itertools import count
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from fitwright import storage
from fitwright.functions.draws import DEFAULT_SEED
from fitwright.models.network import Architecture, Network
from fitwright.models.shards import (
    VALIDATION_BLOCK,
    Arrays,
    Shards,
    as_arrays,
    packed_shards,
    with_default_weight,
)
from fitwright.operators.metrics import average_precision
from fitwright.session import MAX_CONCURRENT_STEPS, run_concurrently

VALIDATION_FOLD = 1
# Averaging across shards reduces the effective step size; momentum between rounds compensates (Hsu et al., 2019).
AVERAGE_MOMENTUM = 0.5
ADAM_BETA_1 = 0.9
ADAM_BETA_2 = 0.999
ADAM_EPSILON = 1e-7
# The moments of a dead unit decay into subnormal floats, which are many times slower to process.
# Flush them to zero just before that point, when they are already far too small to affect a weight.
NEGLIGIBLE_MOMENT, STEPS_PER_FLUSH = 1e-34, 64

# Indices into a block's vector of metric sums. MEASUREMENTS is the vector's length.
TRAIN_LOSS, TRAIN_WEIGHT, VALID_LOSS, VALID_WEIGHT, LEARNED_WEIGHT, MEASUREMENTS = (
    range(6)
)


@dataclass(frozen=True)
class Training:
    """Training hyperparameters. If ``patience`` is set, stop after that many epochs with no ``monitor`` improvement.

    ``monitor`` is the validation loss or the exact average precision of class 1. The learning rate is multiplied by
    ``decay`` after each epoch. ``weight_decay`` regularizes the weights used by a batch, and ``selection`` shrinks
    entire input features to zero, which helps when only a few of many columns are informative. Each step uses
    ``batch_size`` rows from one shard, and the shards are averaged every ``local_steps`` steps.
    """

    epochs: int = 10
    learning_rate: float = 0.003
    decay: float = 1.0
    weight_decay: float = 0.0
    selection: float = 0.0
    batch_size: int = 64
    local_steps: int = 256
    patience: int | None = None
    monitor: Literal["valid_loss", "valid_pr_area"] = "valid_loss"
    seed: int = DEFAULT_SEED

    def rate_at(self, completed_epochs: int) -> float:
        """Return the decayed learning rate after ``completed_epochs`` epochs."""
        return self.learning_rate * self.decay**completed_epochs


@dataclass
class Run:
    """Training state of one network. It is validated on the ``held_out`` fold and trained on all other rows.

    ``best`` is the network from the best epoch, selected by training loss if there are no validation rows. If
    ``first_epoch`` is 0, the initial weights are also a candidate. ``on_epoch`` is called after each epoch is
    evaluated. ``optimizer`` holds Adam's first and second moments for each weight, followed by the step count.
    """

    network: Network
    training: Training
    held_out: int = VALIDATION_FOLD
    first_epoch: int = 1
    on_epoch: Callable[["Run"], None] | None = None
    history: list[dict] = field(default_factory=list)
    best: Network | None = None
    best_figures: dict | None = None
    velocity: np.ndarray | float = 0.0
    optimizer: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        self.optimizer = np.zeros(2 * len(self.network.weights) + 1, np.float32)

    @property
    def state(self) -> np.ndarray:
        """The state sent to every shard at the start of a sync round: the weights, followed by ``optimizer``."""
        return np.concatenate([self.network.weights, self.optimizer], dtype=np.float32)

    @property
    def best_epoch(self) -> int:
        """The epoch that produced ``best``."""
        return self.best_figures["epoch"]

    @property
    def finished(self) -> bool:
        """Whether the run has diverged, reached its epoch limit or triggered early stopping."""
        if not self.history:
            return False
        last = self.history[-1]
        if not math.isfinite(self._cost(last)):
            return True
        return (
            last["epoch"] >= self.training.epochs
            or last["epoch"] - self.best_epoch == self.training.patience
        )

    def record(self, epoch: int, metrics: dict) -> None:
        """Append the current metrics to the history, and update ``best`` if they are the best so far."""
        if epoch < self.first_epoch:
            return
        self.history.append({"epoch": epoch, **metrics})
        if self._cost(metrics) < (
            self._cost(self.best_figures) if self.best else math.inf
        ):
            self.best, self.best_figures = self.network, self.history[-1]
        if self.on_epoch:
            self.on_epoch(self)

    def advance(self, mean_delta: np.ndarray) -> None:
        """Apply the state delta averaged across shards, with momentum on the weight update."""
        weights_delta, optimizer_delta = np.split(
            mean_delta, [len(self.network.weights)]
        )
        self.optimizer += optimizer_delta
        self.velocity = AVERAGE_MOMENTUM * self.velocity + weights_delta
        self.network = Network(
            self.network.architecture, self.network.weights + self.velocity
        )

    def _cost(self, metrics: dict) -> float:
        """Return the monitored metric as a cost (lower is better), falling back to validation, then training loss."""
        if not math.isfinite(metrics["train_loss"] or 0.0):
            return math.inf
        if (
            self.training.monitor == "valid_pr_area"
            and metrics["valid_pr_area"] is not None
        ):
            return -metrics["valid_pr_area"]
        return (
            metrics["valid_loss"]
            if metrics["valid_loss"] is not None
            else metrics["train_loss"] or 0.0
        )


@dataclass(frozen=True)
class CheckpointStore:
    """A directory of a run's best-so-far checkpoints. ``facts`` is metadata saved with each, such as class names."""

    spark: SparkSession
    folder: str
    facts: Mapping = field(default_factory=dict)

    def keep_if_best(self, run: Run) -> None:
        """Save the current network if it is the run's best. If interrupted, the previous checkpoint stays readable."""
        if run.best is run.network:
            name = storage.unique_name(f"epoch-{run.best_epoch:04d}")
            run.best.save(self.spark, storage.join(self.folder, name))
            entry = {"network": name, "figures": run.best_figures, "facts": self.facts}
            storage.publish_json(self.spark, self._entry(self._count()), entry)

    def load_best(self, expected: Architecture | None = None) -> tuple[Network, dict]:
        """Load the latest checkpoint and its metrics. Raise an error if the metadata or layer sizes do not match."""
        entry = storage.read_json(self.spark, self._entry(max(self._count() - 1, 0)))
        if mismatched_keys := [
            name
            for name, value in self.facts.items()
            if entry["facts"].get(name) != value
        ]:
            raise ValueError(
                f"The checkpoint in {self.folder} has other {', '.join(mismatched_keys)}."
            )
        return (
            Network.load(
                self.spark, storage.join(self.folder, entry["network"]), expected
            ),
            entry["figures"],
        )

    def _entry(self, version: int) -> str:
        return storage.join(self.folder, f"best-{version:04d}.json")

    def _count(self) -> int:
        return next(
            version
            for version in count()
            if not storage.exists(self.spark, self._entry(version))
        )


def resume_run(saved_network: Network, training: Training) -> Run:
    """Create a run that resumes from saved weights. Its ``best`` is never worse than the saved network."""
    return Run(saved_network, training, first_epoch=0)


def build_training_shards(
    df: DataFrame,
    key: str,
    training: Training,
    watched_fold: int | None = None,
    width: int | None = None,
    prepare: Callable[[DataFrame], DataFrame] | None = None,
) -> AbstractContextManager[Shards]:
    """Pack ``features``, ``label`` and the optional ``weight`` and ``fold`` columns into shards for :func:`train`.

    Each block holds the rows for one sync round of ``training``. Rows in ``watched_fold`` are never used for training.
    See :func:`~fitwright.models.shards.packed_shards` for ``width`` and ``prepare``.
    """

    def select_examples(source: DataFrame) -> DataFrame:
        fold = col("fold") if "fold" in source.columns else lit(0).alias("fold")
        return with_default_weight(source).select(
            key, col("features").cast("array<float>"), "label", "weight", fold
        )

    split_fn = partial(stretch_blocks, training, watched_fold)
    if prepare:
        return packed_shards(
            df,
            key,
            split_fn,
            width=width,
            prepare=lambda source: select_examples(prepare(source)),
        )
    return packed_shards(select_examples(df), key, split_fn, width=width)


def fit_network(
    df: DataFrame,
    key: str,
    network: Network,
    training: Training,
    on_epoch: Callable[[Run], None] | None = None,
    first_epoch: int = 1,
) -> Run:
    """Train a newly initialized or loaded ``network`` on the rows whose ``split`` is ``train``.

    Rows in the ``valid`` split are used only for evaluation, and all other rows are ignored.
    """
    fold = when(col("split") == "valid", VALIDATION_FOLD).otherwise(0)
    run = Run(network, training, first_epoch=first_epoch, on_epoch=on_epoch)
    input_df = df.where(col("split").isin("train", "valid")).withColumn("fold", fold)
    with build_training_shards(
        input_df, key, training, watched_fold=VALIDATION_FOLD, width=network.inputs
    ) as shards:
        train(shards, [run])
    if run.best is None:
        raise ArithmeticError(
            "Training diverged in its first epoch; scale the inputs or lower the learning rate."
        )
    return run


def train(shards: Shards, runs: Sequence[Run]) -> None:
    """Train all runs, epoch by epoch, until each has finished.

    Runs share their passes over the data. If there are fewer shards than cores, the runs are split into enough
    concurrent groups to keep all cores busy. The grouping does not affect the results.
    """
    spark = shards.packed.sparkSession
    num_groups = min(
        len(runs),
        MAX_CONCURRENT_STEPS,
        math.ceil(spark.sparkContext.defaultParallelism / shards.count),
    )
    train_fn = partial(_train_run_group, shards, shards.learning_blocks())
    run_concurrently(
        spark,
        *[
            partial(train_fn, runs[i::num_groups], runs[0].training.seed)
            for i in range(num_groups)
        ],
    )


def _train_run_group(
    shards: Shards, blocks: int, runs: Sequence[Run], seed: int
) -> None:
    epoch = 0
    while active_runs := [run for run in runs if not run.finished]:
        first_block, *remaining_blocks = (
            np.random.default_rng([seed, epoch]).permutation(blocks).tolist()
        )
        pr_auc_jobs = [
            partial(_compute_average_precision, shards, run) for run in active_runs
        ]
        first_round = partial(
            _run_sync_round, shards, active_runs, epoch, first_block, with_losses=True
        )
        results, *pr_aucs = run_concurrently(
            shards.packed.sparkSession, first_round, *pr_auc_jobs
        )
        for run, (sums, delta), pr_auc in zip(active_runs, results, pr_aucs):
            run.record(epoch, _compute_mean_losses(sums) | {"valid_pr_area": pr_auc})
            if not run.finished:
                run.advance(delta)
        if unfinished := [run for run in active_runs if not run.finished]:
            for block in remaining_blocks:
                for run, (_, delta) in zip(
                    unfinished,
                    _run_sync_round(shards.block(block), unfinished, epoch, block),
                ):
                    run.advance(delta)
        epoch += 1


def stretch_blocks(
    training: Training, watched_fold: int | None, shard: pa.RecordBatch
) -> Iterator[tuple[int, Arrays]]:
    """Randomly split a shard into one block per sync round. ``watched_fold`` and zero-weight rows get a separate one."""
    arrays = as_arrays(shard)
    block_size = training.batch_size * training.local_steps
    train_mask = (arrays["fold"] != watched_fold) & (arrays["weight"] > 0)
    shuffled = np.random.default_rng([training.seed, arrays["shard"][0]]).permutation(
        np.flatnonzero(train_mask)
    )
    blocks = enumerate(np.split(shuffled, range(block_size, len(shuffled), block_size)))
    for block_id, indices in [(VALIDATION_BLOCK, np.flatnonzero(~train_mask)), *blocks]:
        if len(indices := np.sort(indices)):
            yield block_id, {
                name: values[indices] for name, values in arrays.items()
            } | {"block": np.int64(block_id)}


def shuffle_block_batches(
    arrays: Arrays, train_mask: np.ndarray, training: Training, epoch: int
) -> list[np.ndarray]:
    """Return the indices of a block's training rows as mini-batches, reshuffled every epoch."""
    rng = np.random.default_rng(
        [training.seed, epoch, arrays["shard"][0], arrays["block"]]
    )
    shuffled = rng.permutation(np.flatnonzero(train_mask))
    return [
        shuffled[start : start + training.batch_size]
        for start in range(0, len(shuffled), training.batch_size)
    ]


def _run_sync_round(
    shards: Shards,
    runs: Sequence[Run],
    epoch: int,
    block: int,
    with_losses: bool = False,
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return each run's metric sums over all blocks in ``shards`` and its mean state delta from training on ``block``."""
    run_configs = [
        (run.network.architecture, run.training, run.held_out) for run in runs
    ]

    def process_block(states: Sequence[np.ndarray], arrays: Arrays) -> np.ndarray:
        results = []
        with np.errstate(all="ignore"):
            for (architecture, training, held_out), initial_state in zip(
                run_configs, states
            ):
                state, train_mask = initial_state.copy(), arrays["fold"] != held_out
                weights, optimizer = np.split(state, [len(state) // 3])
                network = Network(architecture, weights)
                sums = (
                    _compute_loss_sums(network, arrays, train_mask)
                    if with_losses
                    else np.zeros(MEASUREMENTS)
                )
                if (
                    arrays["block"] == block
                    and epoch < training.epochs
                    and train_mask.any()
                ):
                    _descend(network, optimizer, arrays, train_mask, training, epoch)
                    sums[LEARNED_WEIGHT] = arrays["weight"][train_mask].sum()
                results += [sums, (state - initial_state) * sums[LEARNED_WEIGHT]]
        return np.concatenate(results)

    states = [run.state for run in runs]
    sizes = [size for state in states for size in (MEASUREMENTS, len(state))]
    parts = np.split(
        shards.summing(sum(sizes)).total_given(states, process_block),
        np.cumsum(sizes)[:-1],
    )
    return [
        (sums, delta / (sums[LEARNED_WEIGHT] or 1.0))
        for sums, delta in zip(parts[::2], parts[1::2])
    ]


def _descend(
    network: Network,
    optimizer: np.ndarray,
    arrays: Arrays,
    train_mask: np.ndarray,
    training: Training,
    epoch: int,
) -> None:
    """Run Adam (Kingma and Ba, 2015) in place, updating only the weights and moments that each batch uses."""
    mean_weight = arrays["weight"][train_mask].mean()
    lr, weights, (exp_avg, exp_avg_sq) = (
        training.rate_at(epoch),
        network.weights,
        optimizer[:-1].reshape(2, -1),
    )
    sample_weights = (arrays["weight"] / (mean_weight * training.batch_size)).astype(
        np.float32
    )
    for batch_idx, batch in enumerate(
        shuffle_block_batches(arrays, train_mask, training, epoch)
    ):
        if batch_idx % STEPS_PER_FLUSH == 0:
            optimizer[np.abs(optimizer) < NEGLIGIBLE_MOMENT] = 0
        optimizer[-1] = step = float(optimizer[-1]) + 1
        features, labels = (
            arrays[name].take(batch, axis=0) for name in ("features", "label")
        )
        indices, grad = network.gradient(
            features, labels, sample_weights[batch], training.selection
        )
        if training.weight_decay:
            grad += training.weight_decay * weights[indices]
        first_moment = exp_avg[indices] = (
            ADAM_BETA_1 * exp_avg[indices] + (1 - ADAM_BETA_1) * grad
        )
        second_moment = exp_avg_sq[indices] = (
            ADAM_BETA_2 * exp_avg_sq[indices] + (1 - ADAM_BETA_2) * grad * grad
        )
        bias_corrected_lr = (
            lr * math.sqrt(1 - ADAM_BETA_2**step) / (1 - ADAM_BETA_1**step)
        )
        weights[indices] -= (
            bias_corrected_lr * first_moment / (np.sqrt(second_moment) + ADAM_EPSILON)
        )


def _compute_loss_sums(
    network: Network, arrays: Arrays, train_mask: np.ndarray
) -> np.ndarray:
    """Sum the weighted losses and sample weights, separately for training and validation rows."""
    weight = arrays["weight"]
    losses = weight * network.losses(network.apply(arrays["features"]), arrays["label"])
    return np.array(
        [
            *(
                values[mask].sum()
                for mask in (train_mask, ~train_mask)
                for values in (losses, weight)
            ),
            0,
        ]
    )


def _compute_mean_losses(sums: np.ndarray) -> dict:
    def mean(total: float, weight: float) -> float | None:
        return float(total / weight) if weight else None

    return {
        "train_loss": mean(sums[TRAIN_LOSS], sums[TRAIN_WEIGHT]),
        "valid_loss": mean(sums[VALID_LOSS], sums[VALID_WEIGHT]),
    }


def _compute_average_precision(shards: Shards, run: Run) -> float | None:
    """Return the exact validation PR AUC of the current weights, or None if the run does not monitor it."""
    if run.training.monitor != "valid_pr_area":
        return None
    network, held_out = run.network, run.held_out

    def score_block(arrays: Arrays) -> Iterator[dict]:
        if (valid_mask := arrays["fold"] == held_out).any():
            outputs = network.apply(arrays["features"][valid_mask])
            yield {
                "score": outputs[:, 1].astype(np.float64),
                "label": arrays["label"][valid_mask].astype(np.int32),
            }

    pr_auc = average_precision(shards.rows(score_block, "score double, label int"))
    # Round so that identical rankings give the same PR AUC regardless of floating-point summation order.
    return pr_auc and round(pr_auc, 12)
