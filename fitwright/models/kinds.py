"""Registry of serializable model types, and validation of predictions after a save/load round trip."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, forall, lit, zip_with

from fitwright.models.estimators import EstimatorModel
from fitwright.models.histogram.boosting import BoostedTrees
from fitwright.models.histogram.forest import Forest
from fitwright.models.linear import LinearModel
from fitwright.models.network import Network

Model = BoostedTrees | EstimatorModel | Forest | LinearModel | Network

MODEL_KINDS = {
    "boosted": BoostedTrees,
    "estimator": EstimatorModel,
    "forest": Forest,
    "linear": LinearModel,
    "network": Network,
}
RELOAD_TOLERANCE = 1e-9


class ReloadMismatchError(ValueError):
    """Raised when a reloaded model's predictions differ from those of the original model."""


def get_model_kind(model: object, registry: Mapping[str, type] = MODEL_KINDS) -> str:
    """Return the name under which the model's class is registered."""
    return next(
        name for name, model_cls in registry.items() if isinstance(model, model_cls)
    )


def require_same_outputs(
    trained_df: DataFrame, reloaded_df: DataFrame, join_keys: Sequence[str]
) -> None:
    """Raise unless both DataFrames have the same ``output``, within tolerance, for each unique join key."""
    dfs = [
        df.select(*join_keys, col("output").alias(name))
        for name, df in (("one", trained_df), ("other", reloaded_df))
    ]
    within_tolerance = zip_with(
        "one", "other", lambda left, right: F.abs(left - right) <= RELOAD_TOLERANCE
    )
    is_mismatch = ~coalesce(
        forall(within_tolerance, lambda is_close: is_close), lit(False)
    )
    if (
        mismatches := dfs[0]
        .join(dfs[1], list(join_keys), "full")
        .where(is_mismatch)
        .take(1)
    ):
        raise ReloadMismatchError(
            f"The reloaded model does not score like the trained one: {mismatches[0]}"
        )
