"""Fixed-filter convolution features for batches of images (NumPy, inside tasks).

Two convolution + max-pooling blocks, as in a small image network, but with
fixed filters instead of learned ones: per colour channel a 3 x 3 box filter
and the positive and negative parts of horizontal and vertical Sobel
gradients.  The second block smooths each map again and pools; an adaptive
average pool then reduces every map to a fixed grid, so images of any size
give the same number of features.
"""

from __future__ import annotations

import numpy as np

BOX = np.full((3, 3), 1.0 / 9.0, dtype=np.float32)
SOBEL_X = (np.array([[-1, 0, 1], [-2, 0, 2], [-1, 0, 1]], dtype=np.float32) / 8.0)
SOBEL_Y = SOBEL_X.T.copy()

MAPS_PER_CHANNEL = 5


LEAST_SIDE = 10


def conv3(x: np.ndarray, kernel: np.ndarray) -> np.ndarray:
    """Unpadded stride-1 3 x 3 convolution of ``x`` with shape (N, H, W)."""
    h, w = x.shape[1], x.shape[2]
    out = np.zeros((x.shape[0], h - 2, w - 2), dtype=np.float32)
    for a in range(3):
        for b in range(3):
            if kernel[a, b] != 0:
                out += kernel[a, b] * x[:, a:h - 2 + a, b:w - 2 + b]
    return out


def max_pool2(x: np.ndarray) -> np.ndarray:
    """2 x 2 max pooling with stride 2 (odd edges dropped)."""
    n, h, w = x.shape
    h2, w2 = h // 2, w // 2
    return x[:, :2 * h2, :2 * w2].reshape(n, h2, 2, w2, 2).max(axis=(2, 4))


def adaptive_avg(x: np.ndarray, grid: int) -> np.ndarray:
    """Average pooling of (N, H, W) into (N, grid, grid) cells.

    Cell i covers rows floor(i * H / grid) to ceil((i + 1) * H / grid), so
    maps smaller than the grid repeat their values instead of leaving cells
    empty.
    """
    h, w = x.shape[1], x.shape[2]
    out = np.empty((x.shape[0], grid, grid), dtype=np.float32)
    for i in range(grid):
        r0, r1 = (i * h) // grid, -(-((i + 1) * h) // grid)
        for j in range(grid):
            c0, c1 = (j * w) // grid, -(-((j + 1) * w) // grid)
            out[:, i, j] = x[:, r0:max(r1, r0 + 1), c0:max(c1, c0 + 1)].mean(axis=(1, 2))
    return out


def _relu(v: np.ndarray) -> np.ndarray:
    return np.maximum(v, 0.0)


def conv_pool_features(batch: np.ndarray, grid: int = 4) -> np.ndarray:
    """Features of images ``batch`` (N, H, W, C).

    Images under ``LEAST_SIDE`` pixels a side are extended by their last row and
    column, as two rounds of convolution and pooling need that many.
    Returns (N, grid * grid * MAPS_PER_CHANNEL * C) float32 values.
    """
    more = [max(0, LEAST_SIDE - side) for side in batch.shape[1:3]]
    if any(more):
        batch = np.pad(batch, [(0, 0), (0, more[0]), (0, more[1]), (0, 0)], mode="edge" if batch.size else "constant")
    maps = []
    for ch in range(batch.shape[3]):
        x = batch[..., ch].astype(np.float32)
        gx, gy = conv3(x, SOBEL_X), conv3(x, SOBEL_Y)
        for m in (conv3(x, BOX), _relu(gx), _relu(-gx), _relu(gy), _relu(-gy)):
            m = max_pool2(m)
            m = max_pool2(conv3(m, BOX))
            maps.append(adaptive_avg(m, grid))
    return np.stack(maps, axis=-1).reshape(batch.shape[0], -1)


def feature_count(channels: int, grid: int = 4) -> int:
    return grid * grid * MAPS_PER_CHANNEL * channels
