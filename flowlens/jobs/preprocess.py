"""Clean, encode and scale flows, then reduce them to three principal components."""

from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from flowlens.models.categories import CategoryIndex, index_column
from flowlens.models.components import Projection
from flowlens.models.scaler import Moments
from flowlens.operators.cleaning import (
    drop_missing,
    finite_rows,
    select_incomplete_rows,
)
from flowlens.operators.columns import select_strict
from flowlens.operators.profiling import count_missing_by_column, value_counts
from flowlens.operators.quantiles import compute_box_stats
from flowlens.schema import APPLICATION, FEATURES, MODEL_COLUMNS, VOLUME_FEATURES
from flowlens.session import run_concurrently
from flowlens.sources.reports import write_reports
from flowlens.sources.tables import materialize

# Feature vector columns, in order: the application index, then the numeric features.
VECTOR_COLUMNS = (index_column(APPLICATION), *FEATURES)


def select_model_columns(flows: DataFrame, *extra_columns: str) -> DataFrame:
    """Select ``flow_id``, ``extra_columns`` and the 43 model columns, raising an error if any is missing."""
    return select_strict(flows, ["flow_id", *extra_columns, *MODEL_COLUMNS])


def clean_flows(flows: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the model columns and drop rows with a null or NaN in any of them."""
    return drop_missing(select_model_columns(flows, *extra_columns), MODEL_COLUMNS)


def index_applications(flows: DataFrame) -> DataFrame:
    """Add ``application_name_idx``, the application's frequency rank in ``flows``."""
    return CategoryIndex.fit(flows, [APPLICATION]).apply(flows)


def profile(flows: DataFrame) -> dict[str, DataFrame]:
    """Return summary statistics for the standard profiling charts of a flow table, keyed by title."""
    cleaned_df = clean_flows(flows)
    return {
        "Missing values": count_missing_by_column(
            select_model_columns(flows), MODEL_COLUMNS
        ),
        "Flows per application": value_counts(cleaned_df, APPLICATION).orderBy(
            desc("flow_count")
        ),
        "Volume features": compute_box_stats(cleaned_df, VOLUME_FEATURES),
        "Volume features after scaling": compute_box_stats(
            cleaned_df, VOLUME_FEATURES, scaled=True
        ),
    }


@dataclass(frozen=True)
class Preprocessing:
    """Preprocessing pipeline for a flow table. Each stage is fitted lazily and cached."""

    flows: DataFrame

    @classmethod
    def of_capture_export(cls, export_df: DataFrame) -> "Preprocessing":
        """Build from a CSV export of capture flows, parsing it once and using its composite key as ``flow_id``."""
        return cls(
            materialize(
                export_df.selectExpr(
                    "struct(capture_id, first_frame_no) AS flow_id", "*"
                ),
                "flows",
            )
        )

    @cached_property
    def kept(self) -> DataFrame:
        """Flows with a non-null application and finite features. Infinities would corrupt the standard deviations."""
        return finite_rows(select_model_columns(self.flows), FEATURES).filter(
            f"{APPLICATION} IS NOT NULL"
        )

    @cached_property
    def encoded(self) -> DataFrame:
        return index_applications(self.kept)

    @cached_property
    def projection(self) -> Projection:
        return Projection.fit(self.encoded, VECTOR_COLUMNS)

    def scaled(self) -> DataFrame:
        """Return the encoded flows with ``<column>_scaled`` for each vector column, without fitting PCA."""
        return Moments.of(self.encoded, VECTOR_COLUMNS).scaler.apply(self.encoded)

    def reduced(self, with_scaled: bool = False) -> DataFrame:
        """Return each valid flow's application, its index, ``pc1`` to ``pc3`` and, optionally, the scaled columns."""
        df = self.projection.scaler.apply(self.encoded) if with_scaled else self.encoded
        other_columns = f"* EXCEPT (flow_id, {', '.join(FEATURES)})"
        return self.projection.apply(df).selectExpr("flow_id", other_columns)

    def density_grid(self, cell_size: float = 0.5) -> DataFrame:
        """Bin the principal components into a 3D grid, with each cell's flow count and most frequent application."""
        cell_exprs = {
            f"cell{axis}": f"floor({name} / {cell_size}D)"
            for axis, name in enumerate(self.projection.outputs, 1)
        }
        return (
            self.reduced()
            .groupBy(
                *(F.expr(f"{expr} AS {name}") for name, expr in cell_exprs.items()),
                APPLICATION,
            )
            .agg(F.expr("count(*) AS flows"))
            .groupBy(*cell_exprs)
            .agg(
                F.expr("sum(flows) AS flow_count"),
                F.expr(
                    f"min(struct(-flows, {APPLICATION})).{APPLICATION} AS top_application"
                ),
            )
        )

    def reports(self) -> dict[str, DataFrame]:
        """Return lazily evaluated data quality reports, keyed by title."""
        return {
            "Flows with missing values": select_incomplete_rows(
                select_model_columns(self.flows), MODEL_COLUMNS
            ),
            "Flows kept": self.kept.selectExpr("count(*) AS kept_rows"),
            "Flows per application": value_counts(self.kept, APPLICATION).orderBy(
                desc("flow_count")
            ),
        }

    def run(self, reports_path: str) -> DataFrame:
        """Fit the pipeline and return the ``reduced`` flows, concurrently writing all reports to ``reports_path``."""
        report_task = partial(write_reports, self.reports(), reports_path)
        return run_concurrently(self.flows.sparkSession, self.reduced, report_task)[0]
