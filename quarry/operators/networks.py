"""Small pretrained image networks, usable wherever a network factory is expected.

A network averages each channel of the preprocessed ``3 x 224 x 224`` tensor over a grid and applies
its last layer, a linear one, to the averages, giving one raw score per class.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame


def pooled(batch: np.ndarray, grid: int) -> np.ndarray:
    """Mean of each channel over a ``grid x grid`` partition of ``N x 3 x H x W`` tensors."""
    n, c, h, w = batch.shape
    return batch.reshape(n, c, grid, h // grid, grid, w // grid).mean(axis=(3, 5)).reshape(n, c * grid * grid)


class PooledLinearNetwork:
    """``scores = pooled(x) @ weights.T + bias``; picklable, so it can be shipped to executors."""

    def __init__(self, weights: np.ndarray, bias: np.ndarray):
        self.weights = np.asarray(weights, dtype=np.float32)
        self.bias = np.asarray(bias, dtype=np.float32)
        self.grid = round((self.weights.shape[1] / 3) ** 0.5)

    def __call__(self, batch: np.ndarray) -> np.ndarray:
        return pooled(batch, self.grid) @ self.weights.T + self.bias

    def factory(self):
        return lambda: self


def load_networks(layers: DataFrame) -> tuple[dict[str, PooledLinearNetwork], list[tuple[str, str]]]:
    """The networks of a table of last-layer weights, by name, and the id and name of their classes.

    ``layers`` has a row per network and class: ``network``, ``class``, ``desc`` (the class name),
    ``bias`` and ``weights``. All networks know the same classes. A network's last layer has to fit in
    every task, so the table is read by the driver as a whole.
    """
    rows = layers.select("network", "class", "desc", "bias", "weights").orderBy("network", "class").toPandas()
    networks = {
        str(name): PooledLinearNetwork(np.stack(own["weights"].to_list()), own["bias"].to_numpy())
        for name, own in rows.groupby("network")
    }
    classes = rows.drop_duplicates("class")
    return networks, list(zip(classes["class"], classes["desc"]))
