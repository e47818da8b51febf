"""Image files: decode with Spark's ``image`` source into grey float arrays."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType


@F.pandas_udf(ArrayType(FloatType()))
def _grey_floats(data: pd.Series, channels: pd.Series) -> pd.Series:
    """Bytes of an OpenCV-ordered image to grey values in [0, 1] (channel mean)."""
    out = []
    for raw, c in zip(data, channels):
        px = np.frombuffer(raw, dtype=np.uint8).astype(np.float32) / 255.0
        out.append(px if c == 1 else px.reshape(-1, c)[:, : min(c, 3)].mean(axis=1))
    return pd.Series(out)


def read_images(spark: SparkSession, path: str, kind: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Decode image files under ``path`` (a folder or glob).

    Returns the images as rows of ``path, kind, height, width, pixels`` with
    row-major grey floats, and the ``path`` of each file that can't be decoded.
    """
    img = spark.read.format("image").load(path)
    readable = F.col("image.height") > 0
    images = img.where(readable).select(
        F.col("image.origin").alias("path"),
        F.lit(kind).cast("string").alias("kind"),
        F.col("image.height").alias("height"),
        F.col("image.width").alias("width"),
        _grey_floats(F.col("image.data"), F.col("image.nChannels")).alias("pixels"),
    )
    return images, img.where(~readable).select(F.col("image.origin").alias("path"))
