import numpy as np
import pytest
from pyspark.sql.functions import col

from fitwright.functions.matrices import TENSOR_BATCH_BYTES, map_tensors
from fitwright.operators import images
from tests import plain_images
from tests.support import collect_sorted_rows, evaluate_expression

SCHEMA = "id int, height int, width int, pixels binary"


@pytest.fixture
def pictures(table):
    rng = np.random.default_rng(0)
    sizes = [(1, 1), (1, 7), (4, 4), (9, 3)]
    return table(
        [(i, *size, rng.bytes(size[0] * size[1] * 3)) for i, size in enumerate(sizes)],
        SCHEMA,
    )


def test_valid_pixel_buffer_requires_positive_dimensions_and_matching_length(table):
    cases = [
        (1, 1, b"abc"),
        (1, 1, b"ab"),
        (-1, -1, b"abc"),
        (0, 5, b""),
        (None, 1, b"abc"),
        (2**31 - 1, 2**31 - 1, b""),
    ]
    df = table([(0, *case) for case in cases], SCHEMA)
    assert evaluate_expression(df, images.has_valid_pixel_buffer()) == [
        True,
        *[False] * 5,
    ]


def test_resize_matches_bilinear_reference(pictures):
    for row, (_, resized) in zip(
        pictures.collect(),
        collect_sorted_rows(images.resize_images(pictures, 4, 4, "rgb")),
        strict=True,
    ):
        np.testing.assert_allclose(
            resized, plain_images.resize_bilinear(plain_images.decode(row), 4).ravel()
        )


def test_upscaling_respects_tensor_batch_byte_limit(table):
    thumbnails_df = table([(i, 1, 1, b"abc") for i in range(200)], SCHEMA).coalesce(1)
    resized_tensors = images.build_resized_tensors(224, 224)
    sizes_df = map_tensors(
        thumbnails_df,
        resized_tensors,
        "bytes",
        lambda: lambda batch: [batch.nbytes] * len(batch),
    )
    batch_bytes = [size for _, (size,) in sizes_df.collect()]
    assert (
        len(batch_bytes) == 200
        and TENSOR_BATCH_BYTES / 2 < max(batch_bytes) <= TENSOR_BATCH_BYTES
    )


def test_uncenter_bgr_inverts_centering_and_clips(table):
    rgb_df = table([([10.0, 20.0, 30.0, -5.0, 0.0, 300.0],)], "rgb array<double>")
    bgr_df = rgb_df.select(images.center_bgr(col("rgb")).alias("bgr"))
    assert evaluate_expression(bgr_df, col("bgr"))[0][:3] == pytest.approx(
        [30 - 103.939, 20 - 116.779, 10 - 123.68]
    )
    assert evaluate_expression(bgr_df, images.uncenter_bgr(col("bgr")))[
        0
    ] == pytest.approx([10, 20, 30, 0, 0, 255])


def test_augmentation_matches_reference_and_is_independent_of_partitioning(pictures):
    originals = {row.id: plain_images.decode(row) for row in pictures.collect()}
    augmented_df = images.augment_images(pictures, "id", copies=4, keep_original=True)
    for row in augmented_df.collect():
        expected = (
            plain_images.augmented(originals[row.id], row)
            if row.copy_no
            else originals[row.id]
        )
        np.testing.assert_allclose(plain_images.decode(row), expected, atol=0.501)
    assert collect_sorted_rows(augmented_df) == collect_sorted_rows(
        images.augment_images(pictures.repartition(3), "id", 4, keep_original=True)
    )
