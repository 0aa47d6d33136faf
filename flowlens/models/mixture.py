"""Gaussian mixture models for clustering unlabelled flows.

MLlib's ``GaussianMixture`` adds a small epsilon to every density. Flow features are so heavy-tailed that many
densities fall below it, so those flows get equal responsibilities for all components and the fit does not converge.
This module therefore runs the same expectation-maximisation (EM) algorithm in log space. Each task aggregates its
own points, and only the sufficient statistics, one small matrix per component, are merged.
"""

import logging
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, count, expr

from flowlens.functions.sql import array_of_doubles
from flowlens.models.scaler import NoTrainingRowsError
from flowlens.operators.sampling import DEFAULT_SEED
from flowlens.schema import to_ddl
from flowlens.sources.tables import create_local_dataframe, repartition_small_source

logger = logging.getLogger(__name__)

# Regularises every variance. Flow features are often collinear, and a component may contain only identical flows.
_RIDGE = 1e-6
# Lower bound on a component's mass, for components that have lost all their points.
_MIN_MASS = 1e-12
# Spread of the initial component means around the global mean, in standard deviations.
_INITIAL_SPREAD = 0.5
# Up to this many partial sums are merged directly on the driver. Beyond that, the executors pre-aggregate them.
_DIRECT_MERGES = 256


@dataclass(frozen=True)
class MixtureSettings:
    """EM hyperparameters. The fit converges when the log-likelihood changes by less than ``tolerance``.

    The tolerance applies to the total, or with ``per_point`` to the mean, so iterations do not grow with data size.
    """

    components: int = 2
    max_iterations: int = 100
    tolerance: float = 0.01
    seed: int = DEFAULT_SEED
    per_point: bool = False


@dataclass(frozen=True, eq=False)
class Mixture:
    """A full-covariance Gaussian mixture over the SQL expressions in ``inputs``, ordered by descending weight."""

    inputs: tuple[str, ...]
    weights: np.ndarray
    means: np.ndarray
    covariances: np.ndarray

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        inputs: Sequence[str],
        settings: MixtureSettings = MixtureSettings(),
    ) -> "Mixture":
        """Fit a mixture to finite inputs of roughly unit scale. Partitioning affects only rounding error."""
        blocks = _point_blocks(df, inputs).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            mixture, previous = (
                cls._starting_point(blocks, tuple(inputs), settings),
                -math.inf,
            )
            for _ in range(settings.max_iterations):
                mixture, log_likelihood, num_points = mixture._improved(blocks)
                if abs(log_likelihood - previous) < settings.tolerance * (
                    num_points if settings.per_point else 1
                ):
                    break
                previous = log_likelihood
            else:
                logger.warning(
                    "the mixture was still changing after %d iterations",
                    settings.max_iterations,
                )
        finally:
            blocks.unpersist()
        order = np.argsort(-mixture.weights, kind="stable")
        return cls(
            mixture.inputs,
            mixture.weights[order],
            mixture.means[order],
            mixture.covariances[order],
        )

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the most likely ``component``, its posterior ``probability`` and the row's ``log_likelihood``."""
        log_density_fn = self._log_densities()
        num_features = len(self.inputs)

        @arrow_udf("struct<component int, probability double, log_likelihood double>")
        def predict_component(points: pa.Array) -> pa.Array:
            log_probs = log_density_fn(
                points.flatten().to_numpy().reshape(-1, num_features)
            )
            log_norm = np.logaddexp.reduce(log_probs, axis=0)
            return pa.StructArray.from_arrays(
                [
                    log_probs.argmax(axis=0).astype(np.int32),
                    np.exp(log_probs.max(axis=0) - log_norm),
                    log_norm,
                ],
                ["component", "probability", "log_likelihood"],
            )

        assigned_df = df.withColumn(
            "_best", predict_component(expr(array_of_doubles(self.inputs)))
        )
        return assigned_df.selectExpr("* EXCEPT (_best)", "_best.*")

    def describe(self, df: DataFrame) -> DataFrame:
        """Return one row per component with its weight, means, covariances and number of assigned rows."""
        stats = (
            self.assign(df)
            .groupBy("component")
            .agg(count("*"), F.sum("log_likelihood"))
            .collect()
        )
        sizes = {component: size for component, size, _ in stats}
        total = sum(sizes.values())
        global_stats = (
            total,
            (
                sum(log_likelihood for *_, log_likelihood in stats) / total
                if total
                else None
            ),
        )
        upper_indices = np.triu_indices(len(self.inputs))
        rows = (
            (
                k,
                weight,
                *self.means[k],
                *self.covariances[k][upper_indices],
                sizes.get(k, 0),
                *global_stats,
            )
            for k, weight in enumerate(self.weights)
        )
        column_types = {
            "component": "int",
            "weight": "double",
            **{f"mean{i + 1}": "double" for i in range(len(self.inputs))},
            **{
                f"cov{i + 1}{j + 1}": "double"
                for i, j in zip(*upper_indices, strict=True)
            },
            "flow_count": "bigint",
            "total_flows": "bigint",
            "mean_log_likelihood": "double",
        }
        return create_local_dataframe(df.sparkSession, rows, to_ddl(column_types))

    @classmethod
    def _starting_point(
        cls, blocks: RDD, inputs: tuple[str, ...], settings: MixtureSettings
    ) -> "Mixture":
        """Initialise the components by fitting a single Gaussian and randomly perturbing its mean."""
        num_features = len(inputs)
        num_components = settings.components
        gaussian, *_ = cls(
            inputs, np.ones(1), np.zeros((1, num_features)), np.eye(num_features)[None]
        )._improved(blocks)
        noise = np.random.default_rng(settings.seed).normal(
            scale=_INITIAL_SPREAD, size=(num_components, num_features)
        )
        means = (
            gaussian.means
            + (noise - noise.mean(axis=0))
            @ np.linalg.cholesky(gaussian.covariances[0]).T
        )
        return cls(
            inputs,
            np.full(num_components, 1 / num_components),
            means,
            gaussian.covariances.repeat(num_components, axis=0),
        )

    def _improved(self, blocks: RDD) -> tuple["Mixture", float, float]:
        """Run one EM step. Return the updated mixture, the pre-update total log-likelihood and the point count."""
        log_density_fn = self._log_densities()
        means = self.means

        # With a leading column of ones, one matrix product gives a component's mass, first and second moments.
        def compute_sufficient_stats(points):
            log_probs = log_density_fn(points)
            log_norm = np.logaddexp.reduce(log_probs, axis=0)
            offsets = (np.insert(points - mean, 0, 1.0, axis=1) for mean in means)
            moments = [
                (offset.T * resp) @ offset
                for offset, resp in zip(offsets, np.exp(log_probs - log_norm))
            ]
            return np.append(moments, log_norm.sum())

        depth = 1 if blocks.getNumPartitions() <= _DIRECT_MERGES else 2
        stats = blocks.map(compute_sufficient_stats).treeAggregate(
            0.0, np.add, np.add, depth
        )
        if np.ndim(stats) == 0:
            raise NoTrainingRowsError("no complete flow is left to fit the mixture on")
        moments = stats[:-1].reshape(len(means), len(self.inputs) + 1, -1)
        masses = np.maximum(moments[:, 0, 0], _MIN_MASS)
        shifts = moments[:, 0, 1:] / masses[:, None]
        covariances = (
            moments[:, 1:, 1:] / masses[:, None, None]
            - shifts[:, :, None] * shifts[:, None, :]
        )
        covariances += _RIDGE * np.eye(len(self.inputs))
        return (
            Mixture(self.inputs, masses / masses.sum(), means + shifts, covariances),
            stats[-1],
            masses.sum(),
        )

    def _log_densities(self) -> Callable[[np.ndarray], np.ndarray]:
        """Return a closure that computes weighted log densities per component. It is serialised by value."""
        means = self.means
        cov_chol = np.linalg.cholesky(self.covariances)
        whitening = np.linalg.inv(cov_chol)
        log_norm_constants = np.log(
            np.diagonal(cov_chol, axis1=1, axis2=2) * math.sqrt(2 * math.pi)
        ).sum(axis=1)
        log_coefficients = np.log(self.weights) - log_norm_constants

        def compute_log_densities(points):
            sq_distances = [
                np.square((points - mean) @ matrix.T).sum(axis=1)
                for mean, matrix in zip(means, whitening)
            ]
            return log_coefficients[:, None] - np.array(sq_distances) / 2

        return compute_log_densities


def _point_blocks(df: DataFrame, inputs: Sequence[str]) -> RDD:
    """Return an RDD of NumPy matrices, one per Arrow batch, so that iterations skip query planning and conversion."""
    num_features = len(inputs)

    def serialize_batches(batches):
        for batch in batches:
            yield pa.record_batch(
                [[batch["point"].flatten().to_numpy().tobytes()]], ["block"]
            )

    blocks_df = df.selectExpr(f"{array_of_doubles(inputs)} AS point").mapInArrow(
        serialize_batches, "block binary"
    )
    return repartition_small_source(blocks_df, source=df).rdd.map(
        lambda row: np.frombuffer(row.block).reshape(-1, num_features)
    )
