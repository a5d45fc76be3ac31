"""Batch scoring jobs: build feature tables, compute scores, percentiles and decisions, and publish the results."""

from collections.abc import Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, to_date, when, xxhash64

from fitwright import storage
from fitwright.models.bundle import ModelBundle
from fitwright.operators.joins import join_features, get_latest_records, union_splits
from fitwright.operators.prepare import match_column_case
from fitwright.operators.scoring import (
    TOP_PERCENTILES,
    apply_decision_rule,
    add_quantile_bins,
    add_rank_percentile,
    compute_score_cutoffs,
    build_score_table,
)
from fitwright.plans.census import KEY, filter_by_source_file, read_census
from fitwright.plans.evaluation import (
    RUN_KEYS,
    read_latest_scores,
    has_valid_score,
    is_final_model,
    read_predictions,
)
from fitwright.plans.income import (
    BOOSTED,
    ONEHOT,
    WEIGHTED,
    fit_income_bundle,
    train_income_models,
)
from fitwright.sources.keyed import MergeTable, write_keyed_table
from fitwright.sources.tables import JobOutput, read_table, ensure_parallelism

PERSON = "person_id"
ACCOUNT = "account_id"
SNAPSHOT = "snapshot_date"
PERSON_SNAPSHOT_KEY = [PERSON, SNAPSHOT]
PARTITION_COLUMNS = [SNAPSHOT, "model_name"]
TOP_FEATURES = (
    "education",
    "weeks_worked_in_year",
    "age",
    "capital_gains",
    "dividends_from_stocks",
)

STORE_SCHEMA = "model_name string, epoch_no int, record_id bigint, prediction_id bigint, score double, scored_at timestamp_ntz"

# Decision rule arguments for each published income model.
INCOME_CUTOFFS = {
    BOOSTED: {"percentile_cutoff": 10},
    WEIGHTED: {"score_cutoff": 0.3, "percentile_cutoff": 20},
    ONEHOT: {},
}


def scoring_feature_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    population_table: str = "score_population",
    feature_table: str = "census_records",
    entity_column: str = PERSON,
    date_column: str = SNAPSHOT,
    features: Sequence[str] = TOP_FEATURES,
) -> DataFrame:
    """Join the population to its features on entity and date, and write a feature table with a unique key.

    Keys with multiple feature rows are ambiguous, so they are excluded and written to ``refused`` with their row count.
    """
    output = JobOutput(spark, "scoring_feature_table", output_dir)
    key = [entity_column, date_column]
    features_df = match_column_case(
        read_table(spark, data_dir, feature_table), [*key, *features]
    )
    aggregated_df = features_df.groupBy(*key).agg(
        count("*").alias("records"), *[F.max(name).alias(name) for name in features]
    )
    joined_df = storage.checkpoint(
        join_features(read_table(spark, data_dir, population_table), aggregated_df, key)
    )
    output.write("refused", joined_df.where(col("records") > 1).select(*key, "records"))
    unique_df = joined_df.where(col("records") == 1).drop("records")
    write_keyed_table(
        unique_df, output.claim("features"), key, partition_by=[date_column]
    )
    return output.read("features", unique_df.schema)


def population_scoring(
    spark: SparkSession, data_dir: str, bundle_dir: str
) -> DataFrame:
    """Score the population with a saved bundle, applying prior correction, and add percentile ranks per snapshot."""
    scores = _score_population(spark, data_dir, ModelBundle.load(spark, bundle_dir))
    return add_rank_percentile(scores.select(*PERSON_SNAPSHOT_KEY, "score"), [SNAPSHOT])


def train_income_model(
    spark: SparkSession, data_dir: str, bundle_dir: str, feature_count: int = 10
) -> None:
    """Train the income model on its most important features and save it as a bundle."""
    fit_income_bundle(
        ensure_parallelism(
            filter_by_source_file(read_census(spark, data_dir), "train")
        ),
        feature_count,
    ).save(spark, bundle_dir)


def publish_decisions(
    spark: SparkSession,
    data_dir: str,
    bundle_dir: str,
    output_dir: str | None = None,
    score_cutoff: float | None = None,
    percentile_cutoff: int | None = TOP_PERCENTILES,
) -> DataFrame:
    """Score the population with a saved bundle and write the decisions, flagging the top 20 percent by default."""
    output = JobOutput(spark, "publish_decisions", output_dir)
    bundle = ModelBundle.load(spark, bundle_dir)
    scores = _score_population(spark, data_dir, bundle).select(
        SNAPSHOT, PERSON, KEY, lit(bundle.name).alias("model_name"), "score"
    )
    decisions = add_quantile_bins(scores, [SNAPSHOT]).withColumn(
        "decision", apply_decision_rule(score_cutoff, percentile_cutoff)
    )
    return write_keyed_table(
        decisions,
        output.claim("decisions"),
        PERSON_SNAPSHOT_KEY,
        partition_by=[SNAPSHOT],
    )


def train_to_decisions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save the income model, then score the population and publish the decisions.

    Training is skipped if the output directory already contains a bundle, such as after an interrupted run.
    """
    output = JobOutput(spark, "train_to_decisions", output_dir)
    if not ModelBundle.is_stored(spark, output.path("bundle")):
        train_income_model(spark, data_dir, output.path("bundle"))
    return publish_decisions(spark, data_dir, output.path("bundle"), output.folder)


def publish_model_scores(
    spark: SparkSession,
    data_dir: str,
    models_dir: str,
    output_dir: str | None = None,
    cutoffs: Mapping[str, Mapping[str, float]] = INCOME_CUTOFFS,
    model_name: str | None = None,
    snapshot_date: date | None = None,
) -> DataFrame:
    """Score the population with multiple saved bundles and publish decisions using per-model cutoffs.

    ``cutoffs`` maps bundle names in ``models_dir`` to an optional ``score_cutoff`` and ``percentile_cutoff``.
    A run for a single model or snapshot overwrites only the matching partitions of the ``scores`` table.
    """
    output = JobOutput(spark, "publish_model_scores", output_dir)
    model_names = cutoffs if model_name is None else [model_name]
    bundles = {
        name: ModelBundle.load(spark, storage.join(models_dir, name))
        for name in model_names
    }
    features = dict.fromkeys(
        feature for bundle in bundles.values() for feature in bundle.features
    )
    accounts = _read_accounts(spark, data_dir, snapshot_date)
    records = storage.checkpoint(
        _read_latest_records(spark, data_dir, list(features)).join(
            accounts, PERSON_SNAPSHOT_KEY
        )
    )
    scores_by_model = {
        name: bundle.score(records).select(*PERSON_SNAPSHOT_KEY, ACCOUNT, KEY, "score")
        for name, bundle in bundles.items()
    }
    decision = coalesce(
        *[
            when(col("model_name") == name, apply_decision_rule(**cutoffs[name]))
            for name in model_names
        ]
    )
    ranked_df = add_quantile_bins(
        union_splits("model_name", **scores_by_model), PARTITION_COLUMNS
    ).withColumn("decision", decision)
    score_table = ranked_df.select(
        SNAPSHOT, PERSON, ACCOUNT, KEY, "model_name", "score", "percentile", "decision"
    )
    partition_filter = _build_partition_filter(model_name, snapshot_date)
    return write_keyed_table(
        score_table,
        output.claim("scores"),
        [*PARTITION_COLUMNS, PERSON],
        PARTITION_COLUMNS,
        partition_filter,
    )


def income_models_publish(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoffs: Mapping[str, Mapping[str, float]] = INCOME_CUTOFFS,
) -> DataFrame:
    """Train and save the three income models, then reload them and publish their decisions."""
    output = JobOutput(spark, "income_models_publish", output_dir)
    train_income_models(spark, data_dir, output.path("models"))
    return publish_model_scores(
        spark, data_dir, output.path("models"), output.folder, cutoffs
    )


def score_table_publish(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    processed_at: datetime = datetime(2024, 1, 15, 6),
    entity_column: str = PERSON,
    account_column: str = ACCOUNT,
    model_name: str | None = None,
    snapshot_date: date | None = None,
    score_cutoff: float | None = None,
    percentile_cutoff: int | None = TOP_PERCENTILES,
) -> DataFrame:
    """Publish the population's latest logged scores as the standard score table, flagging the top 20% by default.

    The ID columns are renamed to ``entity_column`` and ``account_column``. A run for a single model or snapshot
    overwrites only the matching partitions.
    """
    output = JobOutput(spark, "score_table_publish", output_dir)
    predictions = read_predictions(spark, data_dir).where(
        is_final_model() & has_valid_score()
    )
    if model_name is not None:
        predictions = predictions.where(col("model_name") == model_name)
    # Deduplicate each side before joining so that no record or person can become a hot key and skew the join.
    record_scores = get_latest_records(
        predictions.select("model_name", KEY, "prediction_id", "score"),
        ["model_name", KEY],
        "prediction_id",
    )
    person_scores = record_scores.join(
        read_census(spark, data_dir).select(KEY, *PERSON_SNAPSHOT_KEY), KEY
    ).drop(KEY)
    scores = get_latest_records(
        person_scores, ["model_name", *PERSON_SNAPSHOT_KEY], "prediction_id"
    ).join(_read_accounts(spark, data_dir, snapshot_date), PERSON_SNAPSHOT_KEY)
    renamed_df = scores.withColumnsRenamed(
        {PERSON: entity_column, ACCOUNT: account_column}
    )
    score_table = build_score_table(
        renamed_df,
        processed_at,
        entity_column,
        account_column,
        score_cutoff,
        percentile_cutoff,
    )
    partition_filter = _build_partition_filter(model_name, snapshot_date)
    return write_keyed_table(
        score_table,
        output.claim("scores"),
        [*PARTITION_COLUMNS, entity_column],
        PARTITION_COLUMNS,
        partition_filter,
    )


def decision_rules(
    spark: SparkSession,
    data_dir: str,
    score_cutoff: float = 0.5,
    percentile_cutoff: int = TOP_PERCENTILES,
) -> DataFrame:
    """Apply three decision rules to each logged score: most likely class, score cutoff and percentile cutoff."""
    rules = {
        "by_class": apply_decision_rule(),
        "by_score": apply_decision_rule(score_cutoff=score_cutoff),
        "by_percentile": apply_decision_rule(percentile_cutoff=percentile_cutoff),
    }
    return add_quantile_bins(read_latest_scores(spark, data_dir), RUN_KEYS).withColumns(
        rules
    )


def approx_score_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the 99 percentile cutoffs of each final model without ranking its scores."""
    predictions = read_predictions(spark, data_dir).where(
        is_final_model() & has_valid_score()
    )
    return compute_score_cutoffs(
        predictions.select("prediction_id", "model_name", "score").distinct(),
        ["model_name"],
    )


def open_score_store(spark: SparkSession, path: str) -> MergeTable:
    """Open the merge table that holds the latest score per model, epoch and record."""
    return MergeTable(
        spark,
        path,
        STORE_SCHEMA,
        [*RUN_KEYS, KEY],
        lambda df: get_latest_records(df, [*RUN_KEYS, KEY], "prediction_id"),
    )


def score_store_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the logged scores into ``store`` in daily batches, keeping the highest prediction ID per key.

    The log is partitioned by day in a single pass. Each batch ID combines the day and a content hash, so a rerun
    skips days that are already merged unless late-arriving rows have changed them.
    """
    output = JobOutput(spark, "score_store_upsert", output_dir)
    predictions = (
        read_predictions(spark, data_dir)
        .where(has_valid_score())
        .drop("logits")
        .withColumn("day", to_date("scored_at"))
    )
    batches = output.write("batches", predictions, partition_by=["day"])
    content_hash = F.sum(xxhash64("prediction_id").cast("decimal(38,0)"))
    store = open_score_store(spark, output.path("store"))
    for day, fingerprint in sorted(batches.groupBy("day").agg(content_hash).collect()):
        store.merge(
            f"{day}:{fingerprint}", batches.where(col("day") == day).drop("day")
        )
    return store.read()


def _score_population(
    spark: SparkSession, data_dir: str, bundle: ModelBundle
) -> DataFrame:
    """Score the latest record for each person and snapshot in the population."""
    population = match_column_case(
        read_table(spark, data_dir, "score_population"), PERSON_SNAPSHOT_KEY
    )
    return bundle.score(
        join_features(
            population,
            _read_latest_records(spark, data_dir, bundle.features),
            PERSON_SNAPSHOT_KEY,
        )
    )


def _read_latest_records(
    spark: SparkSession, data_dir: str, features: Sequence[str]
) -> DataFrame:
    """Return the latest record for each person and snapshot, reading only the required columns."""
    required_columns = [*PERSON_SNAPSHOT_KEY, KEY, *features]
    return get_latest_records(
        match_column_case(
            read_table(spark, data_dir, "census_records"), required_columns
        ).select(*required_columns),
        PERSON_SNAPSHOT_KEY,
        KEY,
    )


def _read_accounts(
    spark: SparkSession, data_dir: str, snapshot_date: date | None
) -> DataFrame:
    """Return the minimum account ID for each person and snapshot in the population."""
    population = read_table(spark, data_dir, "score_population")
    if snapshot_date is not None:
        population = population.where(col(SNAPSHOT) == snapshot_date)
    return population.groupBy(*PERSON_SNAPSHOT_KEY).agg(F.min(ACCOUNT).alias(ACCOUNT))


def _build_partition_filter(model_name: str | None, snapshot_date: date | None) -> dict:
    return {
        name: value
        for name, value in zip(PARTITION_COLUMNS, (snapshot_date, model_name))
        if value is not None
    }


JOBS = [
    scoring_feature_table,
    population_scoring,
    train_income_model,
    publish_decisions,
    train_to_decisions,
    publish_model_scores,
    income_models_publish,
    score_table_publish,
    decision_rules,
    approx_score_cutoffs,
    score_store_upsert,
]
