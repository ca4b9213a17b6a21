"""Image jobs: planar to interleaved pixels, the catalog, decoding, tensors and batched inference."""

from __future__ import annotations

import os

import numpy as np
import pytest
from quarry.operators.image_copies import altered_copies, candidate_pairs, centred, perceptual_hashes
from tests.oracle import assert_matches_sql


def _write_gallery(spark, sf001, root):
    rows = spark.read.parquet(f"{sf001}/image_files.parquet").collect()
    for r in rows:
        target = os.path.join(root, r["path"])
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "wb") as fh:
            fh.write(bytes(r["content"]))
    return rows


class ColourNetwork:
    """A fixed linear test network: scores are channel means times fixed weights."""

    weights = np.array([[1.0, 0.0, 0.0], [0.0, 1.0, 0.0], [0.0, 0.0, 1.0], [0.5, 0.5, 0.5]], dtype=np.float32)

    def __call__(self, batch):
        return batch.mean(axis=(2, 3)) @ self.weights.T


def test_altered_copies_equal_all_pairs(spark, sf01):
    shards = spark.read.parquet(f"{sf01}/image_shards.parquet").select("image_id", "data")
    rows = [(r["image_id"], bytes(r["data"])) for r in shards.collect()]
    draw = np.random.default_rng(3)
    for i, (_, data) in enumerate(rows[:40]):  # the same pictures with other brightness, contrast and some noise
        if len(data) == 3072:
            pixels = np.frombuffer(data, "uint8") * 0.5 + 40 + draw.normal(0, i / 10, 3072)
            rows.append((10**6 + i, pixels.clip(0, 255).astype("uint8").tobytes()))
    rows += [(-1, bytes(3072)), (-2, b"\x07" * 3072), (-3, b"short"), (-4, None)]
    whole = [(i, centred(data)) for i, data in rows if data and len(data) == 3072]
    vectors = np.stack([v for _, v in whole])
    alike = vectors @ vectors.T
    expected = {
        tuple(sorted((whole[a][0], whole[b][0]))): alike[a, b] for a, b in zip(*np.nonzero(np.triu(alike >= 0.95, 1)))
    }
    found = {(r[0], r[1]): r[2] for r in altered_copies(spark.createDataFrame(rows, "image_id long, data binary").repartition(4)).collect()}
    assert len(expected) >= 35
    assert set(found) <= set(expected) and len(found) >= 0.98 * len(expected)
    assert {pair for pair, s in expected.items() if s >= 0.99} <= set(found)
    assert all(found[pair] == pytest.approx(expected[pair]) for pair in found)


def test_pictures_that_are_only_similar_are_not_compared_by_pixels(spark):
    draw = np.random.default_rng(4)
    common, own = draw.normal(size=3072), draw.normal(size=(60, 3072))
    pixels = (common * 0.88**0.5 + own * 0.12**0.5) * 30 + 128  # invented pictures, any two with a correlation of 0.88
    rows = [(i, x.clip(0, 255).astype("uint8").tobytes()) for i, x in enumerate([*pixels, pixels[7] * 0.8 + 20])]
    hashes = perceptual_hashes(spark.createDataFrame(rows, "image_id long, data binary"), 3072)
    assert [tuple(r) for r in candidate_pairs(hashes).collect()] == [(7, 60)]
