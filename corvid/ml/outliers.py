"""How far each specimen's measurements lie from the pattern of its age class."""

from __future__ import annotations

from functools import reduce
from operator import add

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.ml.features import MEASUREMENTS, load_features

# A class whose correlation matrix has a smaller eigenvalue than this counts as having no inverse.
SMALLEST_EIGENVALUE = 1e-10


def whitening(covariance: np.ndarray) -> np.ndarray | None:
    """A matrix W with ``W' W`` the inverse of ``covariance``, or None if it has no inverse; units don't matter."""
    spread = np.sqrt(np.diag(covariance))
    if not spread.all():
        return None
    values, vectors = np.linalg.eigh(covariance / np.outer(spread, spread))
    return None if values[0] < SMALLEST_EIGENVALUE else (vectors / np.sqrt(values)).T / spread


def specimen_outliers(features: DataFrame) -> DataFrame:
    """``(specimen_id, label, squared_distance)``: the squared Mahalanobis distance of each specimen within its age class.

    It is NULL in a class whose measurements have no invertible covariance, such as one of fewer than 8 specimens. Spark
    sums up means and covariances in one pass; only one row per class is inverted, and it is joined back to the specimens.
    """
    size = len(MEASUREMENTS)
    x = [F.col("features")[i + 1] for i in range(size)]
    figures = features.groupBy("label").agg(
        F.count(F.lit(1)).alias("specimens"), F.array(*[F.avg(v) for v in x]).alias("mean"),
        F.array(*[F.covar_pop(x[min(i, j)], x[max(i, j)]) for i in range(size) for j in range(size)]).alias("covariance"))

    def invert(batches):
        for batch in batches:
            weights = [None if n <= size else whitening(np.reshape(c, (size, size))) for n, c in zip(batch["specimens"], batch["covariance"])]
            yield pd.DataFrame({"label": batch["label"], "mean": batch["mean"], "weights": [None if w is None else w.ravel() for w in weights]})

    classes = figures.mapInPandas(invert, "label int, mean array<double>, weights array<double>")
    centred = features.join(F.broadcast(classes), "label").select(
        "specimen_id", "label", "weights", *[(v - F.col("mean")[i]).alias(f"_{i}") for i, v in enumerate(x)])
    parts = [reduce(add, [F.col("weights")[i * size + j] * F.col(f"_{j}") for j in range(size)]) for i in range(size)]
    return (centred.select("specimen_id", "label", *[p.alias(f"_{i}") for i, p in enumerate(parts)])
            .select("specimen_id", "label", reduce(add, [F.col(f"_{i}") * F.col(f"_{i}") for i in range(size)]).alias("squared_distance")))


def run_specimen_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return specimen_outliers(load_features(spark, data_dir))
