import pyarrow as pa
from pyspark.sql.functions import array_repeat, col

from fitwright.operators import embeddings
from tests.support import collect_sorted_rows


def test_flat_pooling_splits_batches_into_bounded_chunks():
    token_lists = pa.array([[i] * 20 for i in range(2000)] + [None, []])
    chunks = list(
        embeddings._split_batches(iter([token_lists]), 100, ("sum", "flat"), 1)
    )
    assert pa.concat_arrays(chunks) == token_lists
    assert (
        max(len(chunk.flatten()) for chunk in chunks) * 100
        <= embeddings.MAX_VALUES_PER_CHUNK
    )


def test_vectors_stay_aligned_with_documents_when_batch_is_split(spark, table):
    documents_df = spark.range(0, 1500, 1, 1).withColumn(
        "tokens", array_repeat(col("id") % 7, 20)
    )
    vectors_df = table(
        [(token, [float(token)] * 100) for token in range(7)],
        "token long, vector array<double>",
    )
    pooled_df = embeddings.pool_embeddings(
        documents_df, "tokens", vectors_df, 100, ("sum", "flat")
    )
    actual_df = pooled_df.select("id", col("sum_vector")[0], col("flat_vector")[1999])
    assert collect_sorted_rows(actual_df) == [
        (i, i % 7 * 20, i % 7) for i in range(1500)
    ]
