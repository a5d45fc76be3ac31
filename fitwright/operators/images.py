"""Operators for DataFrames of decoded images: ``height``, ``width`` and ``pixels`` as row-major RGB bytes."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    explode,
    get,
    length,
    lit,
    sequence,
    struct,
    transform,
    when,
)

from fitwright.functions.draws import DEFAULT_SEED, uniform
from fitwright.functions.matrices import TensorSpec, map_tensors
from fitwright.functions.numeric import clip

CHANNELS = 3
# Per-channel means (blue, green, red) that VGG-style networks expect to be subtracted from their input.
BGR_MEANS = [103.939, 116.779, 123.68]


def has_valid_pixel_buffer() -> Column:
    """Check that the dimensions are positive and match the pixel buffer length. Never returns null."""
    height, width = col("height"), col("width")
    is_valid = (
        (height > 0)
        & (width > 0)
        & (length("pixels") == height.cast("double") * width * CHANNELS)
    )
    return coalesce(is_valid, lit(False))


def build_resized_tensors(height: int, width: int, divisor: float = 1.0) -> TensorSpec:
    """Build a tensor spec that resizes images bilinearly at pixel centres and divides them by ``divisor``."""

    def resize_batch(batch: pa.RecordBatch) -> np.ndarray:
        images = _decode_images(batch["height"], batch["width"], batch["pixels"])
        return (
            np.stack(
                [
                    _resize_axis(_resize_axis(image, width, 1), height, 0).ravel()
                    for image in images
                ]
            )
            / divisor
        )

    return TensorSpec(
        ("height", "width", "pixels"), height * width * CHANNELS, resize_batch
    )


def resize_images(
    images: DataFrame, height: int, width: int, output: str, divisor: float = 1.0
) -> DataFrame:
    """Replace each image with a flat array from :func:`build_resized_tensors`, in batches of bounded byte size."""
    return map_tensors(images, build_resized_tensors(height, width, divisor), output)


def center_bgr(rgb: Column) -> Column:
    """Reorder a flat RGB array to BGR and subtract the channel means."""
    return transform(
        rgb,
        lambda _, i: _get_swapped_channel(rgb, i) - get(lit(BGR_MEANS), i % CHANNELS),
    )


def uncenter_bgr(bgr: Column) -> Column:
    """Undo :func:`center_bgr`, clipping to 0..255."""
    means = lit(BGR_MEANS[::-1])
    return transform(
        bgr,
        lambda _, i: clip(
            _get_swapped_channel(bgr, i) + get(means, i % CHANNELS), 0.0, 255.0
        ),
    )


def augment_images(
    images: DataFrame,
    key: str,
    copies: Column | int = 3,
    keep_original: bool = False,
    max_angle: float = 45.0,
    max_zoom: float = 0.5,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Replace each image with ``copies`` randomly rotated, zoomed and flipped versions, using nearest-edge fill.

    Adds ``copy_no`` and the random parameters ``angle``, ``zoom_x``, ``zoom_y`` and ``flipped``, which depend only
    on the key, the copy number and the seed. With ``keep_original``, the unchanged image is kept as copy 0.
    """

    def sample_offset(name: str, limit: float) -> Column:
        offset = (2 * uniform(key, "copy_no", seed=f"{seed}:{name}") - 1) * limit
        return when(col("copy_no") > 0, offset).otherwise(0.0)

    @arrow_udf("binary")
    def warp_batch(
        heights: pa.Array, widths: pa.Array, pixels: pa.Array, warp_params: pa.Array
    ) -> pa.Array:
        pairs = zip(_decode_images(heights, widths, pixels), warp_params.to_pylist())
        return pa.array(
            [_warp_image(image, **params).tobytes() for image, params in pairs],
            pa.binary(),
        )

    param_cols = {
        "angle": sample_offset("angle", max_angle),
        "zoom_x": 1 + sample_offset("zoom_x", max_zoom),
        "zoom_y": 1 + sample_offset("zoom_y", max_zoom),
        "flipped": sample_offset("flipped", 1) < 0,
    }
    copy_numbers = sequence(lit(0 if keep_original else 1), lit(copies), lit(1))
    exploded_df = images.withColumn("copy_no", explode(copy_numbers)).withColumns(
        param_cols
    )
    return exploded_df.withColumn(
        "pixels", warp_batch("height", "width", "pixels", struct(*param_cols))
    )


def _get_swapped_channel(values: Column, index: Column) -> Column:
    return get(values, index + 2 - 2 * (index % CHANNELS))


def _decode_images(heights: pa.Array, widths: pa.Array, pixels: pa.Array):
    for height, width, pixel_bytes in zip(
        heights.to_pylist(), widths.to_pylist(), pixels
    ):
        yield np.frombuffer(pixel_bytes.as_buffer(), np.uint8).reshape(
            height, width, CHANNELS
        )


def _warp_image(
    image: np.ndarray, angle: float, zoom_x: float, zoom_y: float, flipped: bool
) -> np.ndarray:
    """Warp an image around its centre. Coordinates are complex numbers, so rotation is a single multiplication."""
    y, x = np.indices(image.shape[:2], sparse=True)
    centre = complex(image.shape[1] - 1, image.shape[0] - 1) / 2
    zoomed = (-zoom_x if flipped else zoom_x) * (x - centre.real) + 1j * zoom_y * (
        y - centre.imag
    )
    source_coords = centre + zoomed * np.exp(1j * np.radians(angle))
    return np.rint(
        _sample_bilinear(image, source_coords.imag, source_coords.real)
    ).astype(np.uint8)


def _resize_axis(image: np.ndarray, size: int, axis: int) -> np.ndarray:
    """Resize one axis by linear interpolation at ``size`` evenly spaced pixel centres."""
    coords = ((np.arange(size) + 0.5) / size * image.shape[axis] - 0.5).clip(
        0, image.shape[axis] - 1
    )
    lower, upper = (
        image.take(round_fn(coords).astype(int), axis).astype(float)
        for round_fn in (np.floor, np.ceil)
    )
    return lower + (upper - lower) * (coords % 1).reshape(-1, *[1] * (2 - axis))


def _sample_bilinear(image: np.ndarray, y: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Interpolate bilinearly at fractional coordinates, clamped to the image bounds."""
    y = y.clip(0, image.shape[0] - 1)
    x = x.clip(0, image.shape[1] - 1)
    top, left = y.astype(int), x.astype(int)
    bottom = np.ceil(y).astype(int)
    right = np.ceil(x).astype(int)
    y_weight = (y - top)[..., None]
    x_weight = (x - left)[..., None]

    def lerp(start: np.ndarray, end: np.ndarray, weight: np.ndarray) -> np.ndarray:
        return start + (end - start.astype(float)) * weight

    top_values = lerp(image[top, left], image[top, right], x_weight)
    return lerp(
        top_values, lerp(image[bottom, left], image[bottom, right], x_weight), y_weight
    )
