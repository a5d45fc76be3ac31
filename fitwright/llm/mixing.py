"""Mix data sources to target weights using systematic sampling.

Within a source, documents are assigned consecutive intervals whose length is their expected number of copies. All
intervals are shifted by one random offset, and a document is sampled once for each integer in its interval. Its copy
count is therefore the expected value rounded down or up. Because documents are sorted by size, a source deviates from
its target by less than the size of its largest document.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    nanvl,
    regexp_count,
    row_number,
    struct,
    try_divide,
    when,
    xxhash64,
)

from fitwright.functions.columns import constant, named
from fitwright.functions.draws import DEFAULT_SEED, random_bits, uniform
from fitwright.llm.hot_keys import salt_hot_keys
from fitwright.llm.rows import nest_row, text_or_empty, tie_breaker, unnest_row
from fitwright.operators.joins import lookup_join
from fitwright.operators.ranking import add_row_numbers
from fitwright.storage import checkpoint

WORD = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class MixSettings:
    """Settings for source mixing.

    ``budget`` is the output size as a multiple of the total word count. ``max_epochs`` caps upsampling per source.
    """

    budget: float = 1.5
    max_epochs: float = 2.0
    seed: int = DEFAULT_SEED
    key: str = "doc_id"
    source: str = "source"
    text: str = "text"


def cyclic_weights(
    docs: DataFrame, cycle: Sequence[float], source: str = "source"
) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle`` round-robin, in code point order with nulls last."""
    sources = checkpoint(docs.select(named(source).alias("source")).distinct())
    weight_index = (col("position") % len(cycle)).cast("int")
    numbered_df = add_row_numbers(sources, [asc_nulls_last("source")])
    return numbered_df.select(
        "source", constant(list(cycle), "array<double>")[weight_index].alias("weight")
    )


def plan_mix(
    docs: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Return ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies`` for each input row.

    Sizes and targets are word counts. ``weights`` has columns ``source`` and ``weight``; a source with no positive
    weight or no words gets zero copies. The result does not depend on row order or partitioning.

    Null is treated as a regular source. Null or empty texts have size 0 and are sampled at their source's rate. Rows
    with null or duplicate keys are sampled individually, and hot keys are salted to spread them across tasks. Other
    columns are ignored, and empty input returns no rows. Very long texts are counted in full, so a source may deviate
    from its target by the size of such a text.
    """
    docs, salt_col = salt_hot_keys(docs, [settings.key])
    plan = _plan_copies(docs, _row_identity(settings, salt_col), weights, settings)
    return plan.select(
        col("identity.key").alias("doc_id"),
        "source",
        "size",
        "source_size",
        "target",
        "copies",
    )


def mix_sources(
    docs: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Return each row of ``docs`` unchanged, repeated according to :func:`plan_mix`. Texts are shuffled once."""
    docs, salt_col = salt_hot_keys(docs, [settings.key])
    identity = _row_identity(settings, salt_col)
    plan = _plan_copies(docs, identity, weights, settings)
    copy_totals = plan.groupBy("identity").agg(
        count("*").alias("rows"), F.sum("copies").alias("all")
    )
    joined_df = nest_row(
        docs, identity=identity, others=tie_breaker(docs, settings.text)
    ).join(copy_totals, "identity")
    # Distribute copies evenly across rows with the same key, source, text and salt.
    numbered_df = joined_df.withColumn(
        "place", row_number().over(Window.partitionBy("identity").orderBy("others"))
    )
    copies = expr("(`all` + place - 1) div `rows`").cast("int")
    return unnest_row(
        numbered_df.select("row", explode(array_repeat(lit(True), copies)))
    ).drop(salt_col)


def allocate_source_targets(
    sources: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Add a ``target`` column computed from ``source_size`` and ``weight`` by water-filling.

    The budget is allocated in proportion to weight, up to each source's cap. The excess from capped sources is
    redistributed to the others, raising the allocation per unit of weight, until no more sources reach their cap.
    """
    size = col("source_size")
    weight = col("weight")
    cap, level = size * float(max_epochs), 0.0
    while True:
        is_capped = (weight > 0) & (weight * level >= cap)
        remaining_budget = F.sum(size) * float(budget) - F.sum(
            when(is_capped, size).otherwise(0)
        ) * float(max_epochs)
        uncapped_weight = F.sum(when(~is_capped, weight.cast("decimal(38, 18)"))).cast(
            "double"
        )
        next_level = sources.agg(try_divide(remaining_budget, uncapped_weight)).first()[
            0
        ]
        if next_level is None or next_level <= level:
            return sources.withColumn("target", least(weight * level, cap))
        level = next_level


def _plan_copies(
    docs: DataFrame, identity: Column, weights: DataFrame, settings: MixSettings
) -> DataFrame:
    word_count = regexp_count(text_or_empty(settings.text), lit(WORD)).cast("long")
    doc_sizes = checkpoint(
        docs.select(identity, named(settings.source), word_count).toDF(
            "identity", "source", "size"
        )
    )
    sizes_and_weights = doc_sizes.select("source", "size").unionByName(
        weights.select("source", "weight"), allowMissingColumns=True
    )
    weight = greatest(F.max(nanvl(col("weight").cast("double"), lit(0.0))), lit(0.0))
    sources = sizes_and_weights.groupBy("source").agg(
        F.sum("size").alias("source_size"), weight.alias("weight")
    )
    targets = allocate_source_targets(
        checkpoint(sources.dropna(subset="source_size")),
        settings.budget,
        settings.max_epochs,
    )

    sort_keys = ["size", random_bits("identity", seed=settings.seed), "identity"]
    ranked_df = lookup_join(
        add_row_numbers(doc_sizes, sort_keys, ["source"], size="documents"),
        targets,
        ["source"],
    )
    expected_copies = coalesce(try_divide("target", "source_size"), lit(0.0))
    # Expected copies are constant within a source, so the prefix sum reduces to a multiplication. Split off the
    # integer part first so that rounding errors cannot add a copy to a source that is at its cap.
    base_copies = floor(expected_copies)
    offset = uniform("source", seed=settings.seed)
    interval_start, interval_end = (
        offset + (expected_copies - base_copies) * (col("position") + step)
        for step in (0, 1)
    )
    return ranked_df.withColumn(
        "copies",
        base_copies + least(floor(interval_end) - floor(interval_start), lit(1)),
    )


def _row_identity(settings: MixSettings, salt_col: str) -> Column:
    digest = xxhash64(named(settings.source), text_or_empty(settings.text), salt_col)
    return struct(named(settings.key).alias("key"), digest.alias("digest"))
