"""Convert model scores into percentiles, decisions and the published score table."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, percentile_approx, posexplode, when

from fitwright.functions.numeric import floor_div
from fitwright.operators.ranking import rank_descending

SCORE_DECIMALS = 6
TOP_PERCENTILES = 20


def apply_prior_correction(
    score: Column, train_rate: float = 0.5, prior: float = 0.5
) -> Column:
    """Recalibrate a probability from the positive rate of the training sample to that of the population."""
    if not (0 < train_rate < 1 and 0 < prior < 1):
        raise ValueError(
            "The training rate and the prior must lie strictly between 0 and 1."
        )
    positive = score * (prior / train_rate)
    negative = (1 - score) * ((1 - prior) / (1 - train_rate))
    return F.round(positive / (positive + negative), SCORE_DECIMALS)


def add_rank_percentile(
    df: DataFrame, by: Sequence[str] = (), score_column: str = "score"
) -> DataFrame:
    """Add ``percentile`` as ``ceil(100 * rank / size)``, where 1 is best and tied scores get the same value."""
    ranked_df = rank_descending(df, score_column, by, rank="_place", size="_size")
    percentile = _ceil_div(100 * col("_place"), col("_size"))
    return ranked_df.withColumn("percentile", percentile).drop("_place", "_size")


def add_quantile_bins(
    df: DataFrame, by: Sequence[str] = (), score_column: str = "score", bins: int = 100
) -> DataFrame:
    """Add ``percentile`` by binning scores between interpolated quantiles, with the highest scores in bin 1.

    Unlike :func:`add_rank_percentile`, the top score is in bin 1 regardless of group size. Ties share a bin.
    """
    ranked_df = rank_descending(df, score_column, by, rank="_place", size="_size")
    num_higher = col("_place") - 1
    percentile = when(num_higher == 0, 1).otherwise(
        _ceil_div(bins * num_higher, col("_size") - 1)
    )
    return ranked_df.withColumn("percentile", percentile).drop("_place", "_size")


def apply_decision_rule(
    score_cutoff: float | None = None, percentile_cutoff: int | None = None
) -> Column:
    """Return 1 or 0 using the first rule given: minimum ``score``, maximum ``percentile``, or else ``score > 0.5``."""
    if score_cutoff is not None:
        return (col("score") >= score_cutoff).cast("int")
    if percentile_cutoff is not None:
        return (col("percentile") <= percentile_cutoff).cast("int")
    return (col("score") > 0.5).cast("int")


def compute_score_cutoffs(
    df: DataFrame, by: Sequence[str] = (), rank_error: float = 0.0002
) -> DataFrame:
    """Compute each group's approximate score ``cutoff`` for every top ``percentile`` in 1..99.

    ``scores`` is the group's score count. A mergeable quantile sketch avoids ranking, so this costs one aggregation.
    """
    quantiles = [1 - percentile / 100 for percentile in range(1, 100)]
    quantiles_df = df.groupBy(*by).agg(
        percentile_approx("score", quantiles, round(1 / rank_error)).alias("cutoffs"),
        count("score").alias("scores"),
    )
    cutoffs_df = quantiles_df.select(
        *by, posexplode("cutoffs").alias("percentile", "cutoff"), "scores"
    )
    return cutoffs_df.withColumn("percentile", col("percentile") + 1)


def build_score_table(
    scores_df: DataFrame,
    processed_at: datetime,
    entity_column: str,
    account_column: str,
    score_cutoff: float | None = None,
    percentile_cutoff: int | None = TOP_PERCENTILES,
) -> DataFrame:
    """Build the standard eight-column score table, ranked within each ``model_name`` and ``snapshot_date``.

    The account column is optional in ``scores_df`` and is filled with nulls if missing.
    """
    if account_column not in scores_df.columns:
        scores_df = scores_df.withColumn(account_column, lit(None).cast("long"))
    columns = ["snapshot_date", entity_column, account_column, "model_name", "score"]
    return add_quantile_bins(
        scores_df.select(*columns), ["model_name", "snapshot_date"]
    ).withColumns(
        {
            "decision": apply_decision_rule(score_cutoff, percentile_cutoff),
            "processed_at": lit(processed_at.strftime("%Y-%m-%d %H:%M:%S")),
        }
    )


def _ceil_div(dividend: Column, divisor: Column) -> Column:
    return floor_div(dividend + divisor - 1, divisor).cast("int")
