"""Vocabularies, ordinal encoding and one-hot encoding for categorical columns."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_repeat,
    col,
    concat,
    concat_ws,
    count,
    desc,
    expr,
    get,
    least,
    lit,
    posexplode,
    substring_index,
    transform,
    when,
    zip_with,
)

from fitwright.functions.arrays import assemble_array
from fitwright.functions.columns import constant, named, quoted
from fitwright.operators.corpus import require_all_mapped
from fitwright.operators.joins import lookup_join
from fitwright.operators.ranking import add_row_numbers

# Columns with a higher cardinality are encoded with a join instead of a map literal in the query plan.
MAX_INLINE_VALUES = 1000

VOCABULARY_SCHEMA = (
    "column_name string, category string, code int, records bigint, size int"
)


@dataclass(frozen=True)
class CategoryIndex:
    """A mapping from each column's known categories, as strings, to zero-based integer codes.

    ``table`` follows ``VOCABULARY_SCHEMA``, with one row per column and category. ``size`` is the column's cardinality.
    """

    columns: Sequence[str]
    table: DataFrame

    @cached_property
    def sizes(self) -> list[int]:
        """The number of known categories in each column."""
        size_by_column = {entry.column_name: entry.size for entry in self._entries}
        return [size_by_column.get(name, 0) for name in self.columns]

    def encode(
        self, df: DataFrame, output: str = "codes", strict: bool = False
    ) -> DataFrame:
        """Add an array with one code per column. Unknown categories map to null, or raise an error if ``strict``."""
        inline_maps = {name: {} for name in self.columns}
        for entry in sorted(
            self._entries, key=lambda entry: (-entry.records, entry.code)
        ):
            inline_maps[entry.column_name][entry.category] = entry.code
        # Spark scans map literals linearly, so the most frequent categories come first.
        maps = constant(list(inline_maps.values()), "array<map<string,int>>")
        # Per-column lookups use codegen, whereas a higher-order function over all columns would be interpreted.
        lookups = [
            f"try_element_at(_maps[{i}], string({quoted(name)}))"
            for i, name in enumerate(self.columns)
        ]
        codes = expr(f"array({', '.join(lookups)})").cast("array<int>")
        encoded_df = (
            df.withColumn("_maps", maps).withColumn(output, codes).drop("_maps")
        )
        for col_idx, size in enumerate(self.sizes):
            if size > MAX_INLINE_VALUES:
                encoded_df = self._join_codes(encoded_df, col_idx, output)
        return require_all_mapped(encoded_df, output) if strict else encoded_df

    def only(self, columns: Sequence[str]) -> "CategoryIndex":
        """Return the index restricted to ``columns``."""
        return CategoryIndex(
            columns, self.table.where(col("column_name").isin(list(columns)))
        )

    def save(self, path: str) -> None:
        """Write the vocabulary table as Parquet. The path must not already exist."""
        self.table.write.parquet(path)

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, columns: Sequence[str]
    ) -> "CategoryIndex":
        """Load the index for ``columns`` from a saved vocabulary table."""
        return cls(columns, spark.read.schema(VOCABULARY_SCHEMA).parquet(path)).only(
            columns
        )

    @cached_property
    def _entries(self) -> list[Row]:
        """All rows of low-cardinality columns, plus one row per high-cardinality column to provide its size."""
        return self.table.where(
            (col("size") <= MAX_INLINE_VALUES) | (col("code") == 0)
        ).collect()

    def _join_codes(self, df: DataFrame, col_idx: int, output: str) -> DataFrame:
        name = self.columns[col_idx]
        vocab_df = self.table.where(col("column_name") == name)
        lookup_df = vocab_df.select(
            col("category").alias("_category"), col("code").alias("_code")
        )
        joined_df = lookup_join(
            df.withColumn("_category", named(name).cast("string")),
            lookup_df,
            ["_category"],
        )
        codes = transform(
            output, lambda code, i: when(i == col_idx, col("_code")).otherwise(code)
        )
        return joined_df.withColumn(output, codes).drop("_category", "_code")


def category_vocab(train: DataFrame, columns: Sequence[str]) -> CategoryIndex:
    """Index each column's non-null values in lexicographic (code point) order, so ``10`` sorts before ``2``."""
    return CategoryIndex(columns, _index_categories(train, columns, ["category"]))


def frequency_index(
    train: DataFrame, columns: Sequence[str], max_values: int | None = None
) -> CategoryIndex:
    """Index each column's non-null values by descending frequency, then lexicographically, up to ``max_values``."""
    vocab_df = _index_categories(train, columns, [desc("records"), "category"])
    if max_values is not None:
        vocab_df = vocab_df.where(col("code") < max_values).withColumn(
            "size", least("size", lit(max_values))
        )
    return CategoryIndex(columns, vocab_df)


def sparse_one_hot(
    df: DataFrame, index: CategoryIndex, numeric_cols: Sequence[str] = ()
) -> DataFrame:
    """Add a sparse vector (``width``, ``slots``, ``entries``) of one-hot categories followed by the numeric columns.

    Only non-zero entries are stored, so unknown categories have no entry and row size is independent of the width.
    """
    offsets = [0, *accumulate([*index.sizes, *[1] * len(numeric_cols)])]
    values = concat(
        array_repeat(lit(1.0), len(index.columns)), assemble_array(numeric_cols)
    )
    local_indices = concat(
        "_codes",
        transform(assemble_array(numeric_cols), lambda value: when(value != 0, 0)),
    )
    indexed_df = index.encode(df, "_codes").withColumn(
        "_slots",
        zip_with(
            constant(offsets[:-1], "array<int>"),
            local_indices,
            lambda offset, i: offset + i,
        ),
    )
    entries = zip_with(
        "_slots", values, lambda slot, value: when(slot.isNotNull(), value)
    )
    vector = {
        "width": lit(offsets[-1]),
        "slots": array_compact("_slots"),
        "entries": array_compact(entries),
    }
    return indexed_df.withColumns(vector).drop("_codes", "_slots")


def get_encoded_names(index: CategoryIndex, features: Sequence[str]) -> DataFrame:
    """Return the ``name`` of each ``slot`` after one-hot encoding. Indexed ``features`` expand to ``column#value``."""
    widths = dict.fromkeys(features, 1) | dict(zip(index.columns, index.sizes))
    offsets = dict(zip(features, accumulate(widths.values(), initial=0)))
    one_hot_df = index.table.select(
        concat_ws("#", "column_name", "category").alias("name"),
        (constant(offsets, "map<string,int>")[col("column_name")] + col("code")).alias(
            "slot"
        ),
    )
    passthrough = constant(
        {name: offsets[name] for name in features if name not in index.columns},
        "map<string,int>",
    )
    return one_hot_df.unionByName(
        index.table.sparkSession.tvf.explode(passthrough).toDF("name", "slot")
    )


def group_by_source_feature(names_df: DataFrame) -> DataFrame:
    """Group encoded names by source feature (the prefix before the first ``#``), numbered in slot order."""
    sources_df = names_df.groupBy(
        substring_index("name", "#", 1).alias("source_feature")
    ).agg(F.min("slot").alias("first_slot"), count("*").cast("int").alias("slots"))
    source_no = (col("position") + 1).cast("int").alias("source_no")
    return add_row_numbers(sources_df, ["first_slot"]).select(
        "source_feature", source_no, "first_slot", "slots"
    )


def _index_categories(
    train: DataFrame, columns: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Count the categories of all columns in a single scan, and assign codes within each column."""
    values_df = train.select(
        posexplode(assemble_array(columns, "string")).alias("place", "category")
    )
    counts_df = (
        values_df.dropna().groupBy("place", "category").agg(count("*").alias("records"))
    )
    return add_row_numbers(counts_df, order_by, ["place"], position="code").select(
        get(constant(list(columns), "array<string>"), "place").alias("column_name"),
        "category",
        col("code").cast("int"),
        "records",
        col("size").cast("int"),
    )
