"""Feature scaling to unit standard deviation."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from flowlens.functions.sql import quote_identifiers, double, quote_identifier
from flowlens.operators.vectors import to_vector


class NoTrainingRowsError(ValueError):
    """Raised when there are no rows to fit a model on."""


@dataclass(frozen=True)
class Scaler:
    """Divides each column by its standard deviation, without centring. Zero-variance columns scale to 0."""

    columns: tuple[str, ...]
    deviations: tuple[float, ...]

    @property
    def varying(self) -> "Scaler":
        """A scaler restricted to the non-constant columns."""
        slots = [slot for slot, stddev in enumerate(self.deviations) if stddev > 0]
        return Scaler(
            tuple(self.columns[slot] for slot in slots),
            tuple(self.deviations[slot] for slot in slots),
        )

    def scaled(self, exprs: Sequence[str] | None = None) -> list[str]:
        """Return SQL expressions that scale the columns, or ``exprs`` in their place if given."""
        return [
            f"({expr} / {double(stddev)})" if stddev > 0 else "0D"
            for expr, stddev in zip(
                exprs or quote_identifiers(self.columns), self.deviations, strict=True
            )
        ]

    def apply(self, df: DataFrame) -> DataFrame:
        """Add ``<column>_scaled`` for each column."""
        outputs = zip(self.scaled(), self.columns, strict=True)
        return df.selectExpr(
            "*",
            *(
                f"{expr} AS {quote_identifier(f'{column}_scaled')}"
                for expr, column in outputs
            ),
        )


@dataclass(frozen=True)
class Moments:
    """Row count, means and sample standard deviations of non-null, finite columns."""

    row_count: int
    means: tuple[float | None, ...]
    scaler: Scaler

    @classmethod
    def of(cls, df: DataFrame, columns: Sequence[str]) -> "Moments":
        """Compute moments in one pass. The standard deviation is exactly 0 for constant columns or under two rows."""
        summary = Summarizer.metrics("count", "mean", "std", "min", "max").summary(
            to_vector(quote_identifiers(columns))
        )
        # Group by a constant so that empty input yields no rows; Summarizer would otherwise fail.
        rows = (
            df.groupBy(lit(True))
            .agg(summary.alias("summary"))
            .select("summary.*")
            .collect()
        )
        if not rows:
            return cls(
                0, (None,) * len(columns), Scaler(tuple(columns), (0.0,) * len(columns))
            )
        count, means, stddevs, minima, maxima = rows[0]
        stddevs = stddevs.toArray() * (minima.toArray() < maxima.toArray())
        return cls(
            count,
            tuple(means.toArray().tolist()),
            Scaler(tuple(columns), tuple(stddevs.tolist())),
        )
