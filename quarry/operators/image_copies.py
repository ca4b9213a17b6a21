"""Pictures that are the same apart from brightness and contrast.

Two pictures are compared by the correlation of their pixels, each colour taken from its own mean. A perceptual hash has
one bit for each of 3,200 random directions: the side on which the picture lies. The more two pictures correlate, the fewer
bits differ. Pictures with an equal run of 20 bits among the first 800 are candidates, candidates with too many different bits
are dropped, and the rest is compared pixel by pixel. The many bits keep pictures that are only similar out of that last step:
their pairs grow with the square of the pictures.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BANDS, BAND_BITS = 40, 20
HASH_BITS = 3200
#: At a correlation of 0.95 or more, 324 bits differ at most on average; five standard errors more are permitted.
MOST_BITS = 409


def centred(data: bytes) -> np.ndarray:
    """Planar pixels less the mean of their colour, as a vector of length 1 (0 for a picture of even colours)."""
    colours = np.frombuffer(data, "uint8").reshape(3, -1).astype("float64")
    apart = (colours - colours.mean(axis=1, keepdims=True)).ravel()
    length = np.sqrt(apart @ apart)
    return apart / length if length > 1e-9 else np.zeros_like(apart)


def perceptual_hashes(images: DataFrame, data_bytes: int) -> DataFrame:
    """``image_id``, ``bands`` (40 runs of 20 bits) and ``hash`` (all bits, 64 in a number) of every picture that isn't of even colours."""

    @F.pandas_udf("bands array<int>, hash array<long>")
    def hashed(data: pd.Series) -> pd.DataFrame:
        draw, banded = np.random.default_rng(8), BANDS * BAND_BITS
        directions = np.hstack([draw.normal(size=(data_bytes, n)).astype("float32") for n in (banded, HASH_BITS - banded)])
        weights = 1 << np.arange(BAND_BITS)
        out: list = []
        for start in range(0, len(data), 512):
            pixels = np.stack([centred(own) for own in data.iloc[start : start + 512]]).astype("float32")
            bits = pixels @ directions > 0
            bands = (bits[:, :banded].reshape(len(pixels), BANDS, BAND_BITS) @ weights).astype("int32")
            hashes = np.packbits(bits, axis=1).view("int64")
            out += [own if uneven else (None, None) for *own, uneven in zip(bands, hashes, pixels.any(axis=1))]
        return pd.DataFrame(out, columns=["bands", "hash"], dtype="object")

    whole = images.where(F.length("data") == data_bytes)
    return whole.select("image_id", hashed("data").alias("h")).select("image_id", "h.*").where(F.col("bands").isNotNull())


def candidate_pairs(hashes: DataFrame) -> DataFrame:
    """``image_id`` and ``other_id`` (the larger) of all pictures with an equal band and at most ``MOST_BITS`` different bits."""
    banded = hashes.select("image_id", "hash", F.posexplode("bands").alias("band", "bits"))
    other = banded.select(F.col("image_id").alias("other_id"), F.col("hash").alias("other_hash"), "band", "bits")
    different = F.aggregate(
        F.zip_with("hash", "other_hash", lambda a, b: F.bit_count(a.bitwiseXOR(b))), F.lit(0), lambda total, n: total + n
    )
    near = banded.join(other, ["band", "bits"]).where("image_id < other_id").where(different <= MOST_BITS)
    return near.select("image_id", "other_id").distinct()


def altered_copies(images: DataFrame, similarity: float = 0.95, data_bytes: int = 3072) -> DataFrame:
    """``image_id``, ``other_id`` (the larger) and ``similarity`` of all pairs of ``images`` (``image_id``, ``data``) from ``similarity`` on.

    Of pairs at 0.95, one in a hundred may be missed; from 0.99 on, fewer than one in a billion. Choose no lower
    ``similarity``: the hashes are made for this one. Pictures of other than ``data_bytes`` bytes are left out.
    """
    pairs = candidate_pairs(perceptual_hashes(images, data_bytes))

    @F.pandas_udf("double")
    def correlation(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([float(centred(x) @ centred(y)) for x, y in zip(a, b)], dtype="float64")

    pixels = images.select("image_id", "data")
    others = images.select(F.col("image_id").alias("other_id"), F.col("data").alias("other_data"))
    compared = pairs.join(pixels, "image_id").join(others, "other_id")
    found = compared.select("image_id", "other_id", correlation("data", "other_data").alias("similarity"))
    return found.where(F.col("similarity") >= similarity)
