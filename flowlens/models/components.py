"""Principal component analysis (PCA) of scaled features."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from flowlens.functions.sql import double, quote_identifier, sum_of
from flowlens.models.covariance import sample_covariance
from flowlens.models.scaler import Scaler
from flowlens.sources.snapshots import SnapshotStore
from flowlens.sources.tables import create_local_dataframe

# Loadings within this tolerance are treated as tied, since the difference is only rounding error.
_TIE_TOLERANCE = 1e-10


@dataclass(frozen=True)
class Projection:
    """A fitted PCA model: a scaler and the top principal components, each with one loading per column."""

    scaler: Scaler
    loadings: tuple[tuple[float, ...], ...]
    explained_variance: tuple[float, ...]

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], num_components: int = 3
    ) -> "Projection":
        """Fit the scaler and the components from one covariance matrix. Values must be non-null and finite.

        Constant columns are excluded from the fit and get a loading of 0. Each component's largest loading is made
        positive so that signs are deterministic. Components beyond the number of non-constant columns are 0.
        """
        covariance = sample_covariance(df, columns)
        stddevs = np.sqrt(np.maximum(np.diagonal(covariance), 0))
        varying = stddevs > 0
        eigvals, eigvecs = np.linalg.eigh(
            covariance[varying][:, varying] / np.outer(*[stddevs[varying]] * 2)
        )
        loadings = np.zeros((num_components, len(columns)))
        variance_ratios = np.zeros(num_components)
        for component, eig_index in enumerate(np.argsort(-eigvals)[:num_components]):
            loadings[component, varying] = _normalize_sign(eigvecs[:, eig_index])
            variance_ratios[component] = max(eigvals[eig_index], 0) / eigvals.sum()
        scaler = Scaler(tuple(columns), tuple(stddevs.tolist()))
        return cls(
            scaler,
            tuple(map(tuple, loadings.tolist())),
            tuple(variance_ratios.tolist()),
        )

    @property
    def outputs(self) -> list[str]:
        return [f"pc{component}" for component in range(1, len(self.loadings) + 1)]

    def apply(self, df: DataFrame) -> DataFrame:
        """Add ``pc1``, ``pc2``, etc. by projecting the scaled, uncentred columns onto each component."""

        def build_projection_expr(loadings: Sequence[float]) -> str:
            terms = zip(
                self.scaler.columns, loadings, self.scaler.deviations, strict=True
            )
            weighted = [
                f"{quote_identifier(column)} * {double(loading / stddev)}"
                for column, loading, stddev in terms
                if loading
            ]
            return sum_of(weighted or ["0D"])

        components = zip(self.loadings, self.outputs, strict=True)
        return df.selectExpr(
            "*",
            *(
                f"{build_projection_expr(loadings)} AS {name}"
                for loadings, name in components
            ),
        )

    def describe(self, spark: SparkSession) -> DataFrame:
        """Return the loadings, one row per component and column. The result is empty if all columns are constant."""
        rows = [
            (component, slot, column, loadings[slot], ratio)
            for component, (loadings, ratio) in enumerate(
                zip(self.loadings, self.explained_variance, strict=True), 1
            )
            for slot, column in enumerate(self.scaler.columns)
        ]
        schema = "component int, slot int, feature string, loading double, explained_variance double"
        return create_local_dataframe(
            spark, rows if self.scaler.varying.columns else [], schema
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the projection, replacing any previously saved at ``path``."""
        SnapshotStore(spark, path).commit(asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Projection":
        snapshot = SnapshotStore(spark, path).latest()
        if snapshot is None:
            raise FileNotFoundError(f"no projection has been saved at {path}")
        scaler = Scaler(
            tuple(snapshot["scaler"]["columns"]),
            tuple(snapshot["scaler"]["deviations"]),
        )
        return cls(
            scaler,
            tuple(map(tuple, snapshot["loadings"])),
            tuple(snapshot["explained_variance"]),
        )


def _normalize_sign(eigvec: np.ndarray) -> np.ndarray:
    max_index = np.argmax(np.abs(eigvec) >= np.abs(eigvec).max() - _TIE_TOLERANCE)
    return eigvec if eigvec[max_index] > 0 else -eigvec
