"""Forward pass of a small trained image network (NumPy, inside tasks)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from corpuslens.functions.convolution import max_pool2


@dataclass
class Layer:
    """``conv``: weights (3, 3, channels, filters); ``dense``: weights (inputs, units)."""

    kind: str
    weights: np.ndarray
    bias: np.ndarray


def convolve(image: np.ndarray, layer: Layer) -> np.ndarray:
    """Unpadded cross-correlation with stride 1 of an image (H, W, C)."""
    windows = np.lib.stride_tricks.sliding_window_view(image, layer.weights.shape[:2], axis=(0, 1))
    return np.tensordot(windows, layer.weights, axes=([3, 4, 2], [0, 1, 2])) + layer.bias


def class_probabilities(image: np.ndarray, layers: Sequence[Layer]) -> np.ndarray:
    """Probability of each class for one image (H, W, C) with values in 0..1.

    A convolution is followed by 2 x 2 maximum pooling; all layers but the last
    set negative values to 0, and the last ends in a softmax.
    """
    x = image
    for layer in layers[:-1]:
        if layer.kind == "conv":
            x = max_pool2(np.maximum(convolve(x, layer), 0).transpose(2, 0, 1)).transpose(1, 2, 0)
        else:
            x = np.maximum(x.reshape(-1) @ layer.weights + layer.bias, 0)
    scores = (x.reshape(-1) @ layers[-1].weights + layers[-1].bias).astype(np.float64)
    odds = np.exp(scores - scores.max())
    return odds / odds.sum()
