"""Model registry backed by a Parquet table with one row per detector.

Saving appends a row and loading reads the latest. A new detector therefore replaces the old one atomically, a
running scorer never finds the model missing, and previous versions remain available for comparison. Definitions and
category indexes are stored in underscore-prefixed subfolders, which Parquet readers ignore.
"""

import time
from dataclasses import asdict, replace

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import coalesce, col, desc, lit

from flowlens.models.categories import CategoryIndex
from flowlens.models.detector import CLASS_NAMES, Detector, DetectorDefinition
from flowlens.models.scaler import Scaler
from flowlens.models.tree import Node, Tree, TreeSettings
from flowlens.operators.side_tables import SideTable
from flowlens.schema import FEATURES, to_ddl
from flowlens.sources.snapshots import SnapshotStore
from flowlens.sources.storage import Folder
from flowlens.sources.tables import to_arrow_table, to_parquet_bytes

# The last three columns may be missing or null, in which case the inputs default to the 42 features.
_COLUMNS = {
    "detector_id": "bigint",
    "saved_at": "timestamp",
    "deviations": "array<double>",
    "nodes": "array<struct<slot int, threshold double, left_pos int, right_pos int,"
    " benign_rows bigint, anomaly_rows bigint>>",
    "inputs": "array<string>",
    "class_names": "array<string>",
    "categories": "struct<columns array<string>, folder string, is_small boolean>",
}
_DEFINITIONS_DIR = "_definitions"
_CATEGORIES_DIR = "_categories"
# Delay before a saved detector takes effect. It also absorbs minor clock skew.
DEFAULT_NOTICE_SECONDS = 5.0


class DetectorRegistry:
    """A registry of the detectors saved at one path. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)

    def save(
        self, detector: Detector, notice_seconds: float = DEFAULT_NOTICE_SECONDS
    ) -> Detector:
        """Save the detector as the latest version and return it with its id and effective time.

        The effective time is later than the moment the detector becomes visible. A scorer therefore sees every
        detector that a message may require, and selects the same one in live processing and on replay.
        """
        last_id, last_saved_at_us = None, None
        if self._folder.exists():
            last_id, last_saved_at_us = (
                self._table().selectExpr("max(detector_id)", "max(saved_at)").first()
            )
        detector_id = (last_id or 0) + 1
        nodes = [
            (node.slot, node.threshold, node.left_pos, node.right_pos, *node.class_rows)
            for node in detector.tree.nodes
        ]
        categories = detector.categories and self._save_categories(detector.categories)
        model_fields = (
            detector.scaler.deviations,
            nodes,
            detector.scaler.columns,
            CLASS_NAMES,
            categories,
        )
        staging_file = self._folder.new_name("_staged")
        notice_us = max(round(notice_seconds * 1e6), 1)
        while True:
            saved_at_us = max(_now_us() + notice_us, last_saved_at_us or 0)
            arrow_table = to_arrow_table(
                [(detector_id, saved_at_us, *model_fields)], to_ddl(_COLUMNS)
            )
            self._folder.overwrite(staging_file, to_parquet_bytes(arrow_table))
            if _now_us() <= saved_at_us - notice_us // 2:
                self._folder.reveal(staging_file, f"detector-{detector_id}.parquet")
                return replace(
                    detector, detector_id=detector_id, saved_at_us=saved_at_us
                )
            notice_us *= 2

    def newest(self) -> Detector:
        """Return the latest detector by ``saved_at``, then id. Raises ``FileNotFoundError`` if there is none."""
        sort_order = [desc("saved_at"), desc("detector_id")]
        rows = (
            self._table().orderBy(sort_order).take(1) if self._folder.exists() else []
        )
        if not rows:
            raise FileNotFoundError(
                f"no detector has been saved at {self._folder.path}"
            )
        return self._detector(rows[0])

    def history(self, since_us: int | None = None) -> list[Detector]:
        """Return the detectors in chronological order, starting from the one in effect at ``since_us`` if given."""
        if not self._folder.exists():
            return []
        df = self._table()
        if since_us is not None:
            active_saved_at = (
                df.filter(f"saved_at <= {since_us}L")
                .selectExpr("max(saved_at)")
                .scalar()
            )
            df = df.filter(col("saved_at") >= coalesce(active_saved_at, lit(since_us)))
        # Safe to load on the driver: each training run adds one detector of a few kilobytes, regardless of data size.
        detectors = map(self._detector, df.toLocalIterator())
        return sorted(
            detectors, key=lambda detector: (detector.saved_at_us, detector.detector_id)
        )

    def save_definition(self, definition: DetectorDefinition) -> None:
        SnapshotStore(self._spark, self._folder.child(_DEFINITIONS_DIR)).commit(
            asdict(definition)
        )

    def definition(self) -> DetectorDefinition:
        """Return the latest saved definition, for retraining with the same configuration."""
        snapshot = SnapshotStore(
            self._spark, self._folder.child(_DEFINITIONS_DIR)
        ).latest()
        if snapshot is None:
            raise FileNotFoundError(
                f"no detector definition has been saved at {self._folder.path}"
            )
        return DetectorDefinition(
            tuple(snapshot["numeric"]),
            tuple(snapshot["categorical"]),
            snapshot["scale"],
            TreeSettings(**snapshot["tree"]),
        )

    def _table(self) -> DataFrame:
        """Read the registry table, converting ``saved_at`` to epoch microseconds."""
        df = self._spark.read.schema(to_ddl(_COLUMNS)).parquet(self._folder.path)
        return df.selectExpr("* EXCEPT (saved_at)", "unix_micros(saved_at) AS saved_at")

    def _save_categories(self, category_index: CategoryIndex) -> tuple:
        subfolder = self._folder.new_name(f"{_CATEGORIES_DIR}/index")
        category_index.table.rows.write.parquet(self._folder.child(subfolder))
        return category_index.columns, subfolder, category_index.table.is_small

    def _detector(self, row: Row) -> Detector:
        nodes = tuple(
            Node(
                (node.benign_rows, node.anomaly_rows),
                node.slot,
                node.threshold,
                node.left_pos,
                node.right_pos,
            )
            for node in row.nodes
        )
        category_index = None
        if row.categories:
            index_df = self._spark.read.parquet(
                self._folder.child(row.categories.folder)
            )
            category_index = CategoryIndex(
                tuple(row.categories.columns),
                SideTable(index_df, row.categories.is_small),
            )
        scaler = Scaler(tuple(row.inputs or FEATURES), tuple(row.deviations))
        return Detector(
            scaler, Tree(nodes), category_index, row.detector_id, row.saved_at
        )


def _now_us() -> int:
    return time.time_ns() // 1_000
