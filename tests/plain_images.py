"""Per-pixel Python reference implementation of bilinear sampling, used to test the image operators."""

import math

import numpy as np


def decode(row: dict) -> np.ndarray:
    return (
        np.frombuffer(row["pixels"], np.uint8)
        .reshape(row["height"], row["width"], 3)
        .astype(float)
    )


def interpolate_bilinear(image: np.ndarray, y: float, x: float) -> np.ndarray:
    height, width, _ = image.shape
    y, x = min(max(y, 0), height - 1), min(max(x, 0), width - 1)
    corners = {
        (row, column)
        for row in (math.floor(y), math.ceil(y))
        for column in (math.floor(x), math.ceil(x))
    }
    return sum(
        (1 - abs(y - row)) * (1 - abs(x - column)) * image[row, column]
        for row, column in corners
    )


def resize_bilinear(image: np.ndarray, output_size: int) -> np.ndarray:
    y_coords, x_coords = [
        [(i + 0.5) * size / output_size - 0.5 for i in range(output_size)]
        for size in image.shape[:2]
    ]
    return np.array(
        [[interpolate_bilinear(image, y, x) for x in x_coords] for y in y_coords]
    )


def augmented(image: np.ndarray, params: dict) -> np.ndarray:
    center_y = (image.shape[0] - 1) / 2
    center_x = (image.shape[1] - 1) / 2
    cos = math.cos(math.radians(params["angle"]))
    sin = math.sin(math.radians(params["angle"]))
    result = np.empty_like(image)
    for row, column in np.ndindex(image.shape[:2]):
        u = params["zoom_x"] * (column - center_x)
        v = params["zoom_y"] * (row - center_y)
        result[row, column] = interpolate_bilinear(
            image, center_y + u * sin + v * cos, center_x + u * cos - v * sin
        )
    return result[:, ::-1] if params["flipped"] else result
