"""Random Fourier features: low-dimensional vectors whose dot products approximate the RBF kernel.

An exact kernel machine compares all pairs of rows. An explicit feature map turns it into a
linear model, whose cost scales linearly with the row count. See Rahimi and Recht, "Random
Features for Large-Scale Kernel Machines", 2007, and Yu et al., "Orthogonal Random Features", 2016.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, exp

from secondsale.functions.vectors import squared_distance
from secondsale.operators.ordered import with_next_value
from secondsale.schema import PAIR_KEY
from secondsale.sources.folder import Folder

GAMMA = 0.005
N_COMPONENTS = 256


@dataclass(frozen=True)
class KernelMap:
    """Maps features to the cosines and sines of their projections onto fixed random frequencies."""

    gamma: float
    frequencies: list[list[float]]

    @classmethod
    def draw(
        cls,
        n_features: int,
        seed: int,
        gamma: float = GAMMA,
        n_components: int = N_COMPONENTS,
    ) -> KernelMap:
        """Sample a map for exp(-gamma * squared distance). Orthogonal directions reduce its error at no extra cost."""
        rng = np.random.default_rng(seed)
        n_frequencies = n_components // 2
        blocks = rng.standard_normal(
            (math.ceil(n_frequencies / n_features), n_features, n_features)
        )
        directions = np.hstack(np.linalg.qr(blocks)[0])[:, :n_frequencies]
        norms = np.sqrt(2 * gamma * rng.chisquare(n_features, n_frequencies))
        return cls(gamma, (directions * norms).tolist())

    @classmethod
    def load(cls, folder: Folder) -> KernelMap:
        return cls(**folder.require_record("kernel_map"))

    def save(self, folder: Folder) -> None:
        folder.write_record("kernel_map", vars(self))

    @property
    def n_components(self) -> int:
        return 2 * len(self.frequencies[0])

    def mapper(self, same_digits: bool = True) -> Callable[..., np.ndarray]:
        """Return the feature map as a closure over NumPy arrays, so executors can run it without this package.

        Scoring needs ``same_digits``: bit-identical output at any position in a batch, which BLAS does not guarantee.
        """
        frequencies = np.array(self.frequencies)

        def transform(features: pa.ListArray) -> np.ndarray:
            matrix = features.flatten().to_numpy().reshape(-1, len(frequencies))
            angles = np.einsum("ij,jk->ik", matrix, frequencies)
            return np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(
                angles.shape[1]
            )

        def transform_fast(
            features: pa.ListArray, out: np.ndarray | None = None
        ) -> np.ndarray:
            """Derive cosine and sine from one half-angle tangent, which is much cheaper than computing both.

            All operations run in place in ``out`` and are fastest when it is column-major.
            """
            vectors = (
                np.empty((len(features), 2 * frequencies.shape[1]), order="F")
                if out is None
                else out
            )
            (cosines, sines), scale = (
                np.vsplit(vectors.T, 2),
                frequencies.shape[1] ** -0.5,
            )
            matrix = features.flatten().to_numpy().reshape(-1, len(frequencies))
            tangents = np.tan(
                np.matmul(frequencies.T / 2, matrix.T, out=sines), out=sines
            )
            np.square(tangents, out=cosines)
            cosines += 1
            np.divide(2 * scale, cosines, out=cosines)
            np.multiply(tangents, cosines, out=sines)
            cosines -= scale
            return vectors

        return transform if same_digits else transform_fast

    def mapped_column(self, features_col: str = "features") -> Column:
        transform = self.mapper()

        @arrow_udf("array<float>")
        def map_features(values: pa.Array) -> pa.Array:
            vectors = transform(values).astype(np.float32)
            offsets = np.arange(0, vectors.size + 1, vectors.shape[1], dtype=np.int32)
            return pa.ListArray.from_arrays(offsets, vectors.ravel())

        return map_features(features_col)

    def approximate_kernel(self, left_col: str, right_col: str) -> Column:
        """Return the dot product of two mapped vectors. Recomputing the vectors is cheaper than shuffling them."""
        transform = self.mapper()

        @arrow_udf("double")
        def mapped_dot(left: pa.Array, right: pa.Array) -> pa.Array:
            return pa.array(np.einsum("ij,ij->i", transform(left), transform(right)))

        return mapped_dot(left_col, right_col)

    def exact_kernel(self, left_col: str, right_col: str) -> Column:
        return exp(-self.gamma * squared_distance(left_col, right_col))


def compare_kernel_approximation(pairs: DataFrame, kernel_map: KernelMap) -> DataFrame:
    """Compute the exact and approximate kernel between consecutive users of each seller.

    ``pairs`` must have one row per user-seller pair, with a ``features`` column.
    """
    next_pairs = pairs.select(
        col("user_id").alias("next_user_id"), "seller_id", col("features").alias("next")
    )
    return (
        with_next_value(
            pairs.select(*PAIR_KEY), ["seller_id"], "user_id", "next_user_id"
        )
        .join(next_pairs, ["next_user_id", "seller_id"])
        .join(pairs, PAIR_KEY)
        .select(
            *PAIR_KEY,
            "next_user_id",
            kernel_map.exact_kernel("features", "next").alias("exact_kernel"),
            kernel_map.approximate_kernel("features", "next").alias("approx_kernel"),
        )
    )
