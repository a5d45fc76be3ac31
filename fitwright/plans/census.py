"""Column roles, labels and feature engineering jobs for the census dataset."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    flatten,
    lit,
    transform,
    trim,
    when,
    zip_with,
)

from fitwright.functions.arrays import one_hot
from fitwright.functions.columns import constant
from fitwright.operators.categories import (
    category_vocab,
    get_encoded_names,
    frequency_index,
    group_by_source_feature,
    sparse_one_hot,
)
from fitwright.operators.prepare import (
    binary_label,
    cast_by_role,
    class_label,
    drop_columns,
    fill_constant,
)
from fitwright.operators.roles import (
    FeatureSpec,
    infer_spec,
    profile_columns,
    require_columns,
)
from fitwright.operators.splits import bernoulli_split_column
from fitwright.operators.tabular import TabularEncoder
from fitwright.sources.tables import JobOutput, read_table, ensure_parallelism
from fitwright.storage import checkpoint

KEY = "record_id"
WEIGHT = "instance_weight"
INCOME = "income_level"
METADATA_COLUMNS = ["person_id", "snapshot_date", "source_file"]

# The 42 columns of a census file, in file order.
CENSUS_COLUMNS = """
    age class_of_worker detailed_industry_recode detailed_occupation_recode education wage_per_hour
    enroll_in_edu_inst_last_wk marital_stat major_industry_code major_occupation_code race hispanic_origin sex
    member_of_a_labor_union reason_for_unemployment full_or_part_time_employment_stat capital_gains
    capital_losses dividends_from_stocks tax_filer_stat region_of_previous_residence
    state_of_previous_residence detailed_household_and_family_stat detailed_household_summary_in_household
    instance_weight migration_code_change_in_msa migration_code_change_in_reg migration_code_move_within_reg
    live_in_this_house_1_year_ago migration_prev_res_in_sunbelt num_persons_worked_for_employer
    family_members_under_18 country_of_birth_father country_of_birth_mother country_of_birth_self citizenship
    own_business_or_self_employed fill_inc_questionnaire_for_veterans_admin veterans_benefits
    weeks_worked_in_year survey_year income_level
""".split()

# Integer columns that hold numeric quantities.
NUMERIC_COLUMNS = [
    "age",
    "wage_per_hour",
    "capital_gains",
    "capital_losses",
    "dividends_from_stocks",
    "num_persons_worked_for_employer",
    "weeks_worked_in_year",
]

# Integer columns that hold category codes.
INTEGER_CODE_COLUMNS = [
    "detailed_industry_recode",
    "detailed_occupation_recode",
    "own_business_or_self_employed",
    "veterans_benefits",
    "survey_year",
]

# The income level that maps to label 0, and the marital classes in label order.
LOW_INCOME = " - 50000."
MARITAL_CLASSES = [
    "divorced",
    "engaged",
    "married",
    "partnered",
    "separated",
    "single",
    "widowed",
]


def read_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the census table with its expected columns in order. Raise an error if any are missing."""
    census_df = read_table(spark, data_dir, "census_records")
    columns = [KEY, *METADATA_COLUMNS, *CENSUS_COLUMNS]
    require_columns(census_df.columns, columns)
    return census_df if census_df.columns == columns else census_df.select(*columns)


def build_census_spec(
    census_df: DataFrame, codes_as_numbers: bool = False
) -> FeatureSpec:
    """Infer the column roles. Integer codes are categorical unless ``codes_as_numbers`` is set."""
    return infer_spec(
        census_df.schema,
        KEY,
        INCOME,
        WEIGHT,
        None if codes_as_numbers else NUMERIC_COLUMNS,
        METADATA_COLUMNS,
    )


def income_label() -> Column:
    """Return 0 for the low income level and 1 otherwise."""
    return binary_label(col(INCOME), LOW_INCOME)


def marital_label() -> Column:
    """Return the index of the trimmed marital status in ``MARITAL_CLASSES``, or null if it is not listed."""
    return class_label(trim("marital_stat"), MARITAL_CLASSES)


def filter_by_source_file(census_df: DataFrame, source_file: str) -> DataFrame:
    """Return the records from the given source file (``train`` or ``test``)."""
    return census_df.where(col("source_file") == source_file)


def examples(encoder: TabularEncoder, df: DataFrame) -> DataFrame:
    """Encode and checkpoint labelled records for training and scoring, keeping only the columns a model needs."""
    passthrough_columns = [
        name for name in (KEY, "split", "label", "weight") if name in df.columns
    ]
    return checkpoint(encoder.transform(df).select(*passthrough_columns, "features"))


def census_role_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each census column: its modelling role, missing value count and exact cardinality."""
    census_df = read_census(spark, data_dir)
    return profile_columns(ensure_parallelism(census_df), build_census_spec(census_df))


def census_category_vocab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sorted training vocabulary of each categorical column, with codes and counts."""
    census_df, spec = _read_imputed_census(spark, data_dir)
    return category_vocab(
        filter_by_source_file(census_df, "train"), spec.categorical
    ).table.drop("size")


def census_onehot_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each record as a sparse vector of one-hot training categories followed by unscaled numeric features."""
    census_df, spec = _read_imputed_census(spark, data_dir)
    index = category_vocab(filter_by_source_file(census_df, "train"), spec.categorical)
    return sparse_one_hot(census_df, index, spec.numeric).select(
        KEY, "width", "slots", "entries"
    )


def census_capped_frequency_index(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_tokens: int = 5,
) -> DataFrame:
    """Index each categorical column by training frequency, mapping out-of-vocabulary values to index 0.

    Index 0 counts toward ``max_tokens``. The fitted index is saved as ``index``.
    """
    output = JobOutput(spark, "census_capped_frequency_index", output_dir)
    census_df = ensure_parallelism(read_census(spark, data_dir))
    index = frequency_index(
        filter_by_source_file(census_df, "train"),
        build_census_spec(census_df).categorical,
        max_tokens - 1,
    )
    output.write("index", index.table)
    indexes = transform("codes", lambda code: coalesce(code + 1, lit(0)))
    one_hot_sizes = constant([size + 1 for size in index.sizes], "array<int>")
    indexed_df = index.encode(census_df).select(KEY, indexes.alias("indexes"))
    return indexed_df.withColumn(
        "indicators", flatten(zip_with("indexes", one_hot_sizes, one_hot))
    )


def census_standard_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute, encode and standardize all records with an encoder fitted on the training file.

    The encoder is saved and reloaded before it is applied. Records with a string category not seen in training
    get null features and are written to ``rejected`` instead of the ``features`` table.
    """
    output = JobOutput(spark, "census_standard_features", output_dir)
    census_df = drop_columns(
        ensure_parallelism(read_census(spark, data_dir)),
        ["person_id", "account_id", "snapshot_date"],
    )
    spec = build_census_spec(census_df, codes_as_numbers=True)
    TabularEncoder.fit(
        filter_by_source_file(census_df, "train"), spec, standardize=True
    ).save(spark, output.path("preparation"))
    encoded_df = TabularEncoder.load(spark, output.path("preparation")).transform(
        census_df
    )
    is_valid = col("unseen") == 0
    features = when(is_valid, col("features")).alias("features")
    prepared_df = checkpoint(
        encoded_df.select(
            KEY, "source_file", income_label().alias("label"), "unseen", features
        )
    )
    output.write(
        "features",
        prepared_df.where(is_valid).drop("unseen"),
        partition_by=["source_file"],
    )
    output.write(
        "rejected",
        census_df.join(prepared_df.where(~is_valid).select(KEY, "unseen"), KEY),
    )
    return prepared_df.drop("source_file")


def source_feature_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the one-hot feature names back to the source columns that a scoring job must read."""
    census_df = ensure_parallelism(read_census(spark, data_dir))
    spec = build_census_spec(census_df)
    return group_by_source_feature(
        get_encoded_names(
            category_vocab(filter_by_source_file(census_df, "train"), spec.categorical),
            spec.features,
        )
    )


def bernoulli_split(
    spark: SparkSession, data_dir: str, train_share: float = 0.85
) -> DataFrame:
    """Assign each record to the training or validation split deterministically, based only on its key."""
    return read_census(spark, data_dir).select(
        KEY, bernoulli_split_column(KEY, train_share).alias("split")
    )


def _read_imputed_census(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, FeatureSpec]:
    census_df = ensure_parallelism(read_census(spark, data_dir))
    spec = build_census_spec(census_df)
    return fill_constant(cast_by_role(census_df, spec), spec.features), spec


JOBS = [
    census_role_schema,
    census_category_vocab,
    census_onehot_features,
    census_capped_frequency_index,
    census_standard_features,
    source_feature_names,
    bernoulli_split,
]
