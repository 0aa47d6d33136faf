"""Import and export detectors as standard MLlib pipelines."""

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from flowlens.models.detector import CLASS_NAMES, Detector
from flowlens.models.mllib_export import export_detector
from flowlens.models.mllib_import import detector_from_pipeline
from flowlens.models.registry import DetectorRegistry
from flowlens.schema import ANOMALY


def import_pipeline(
    spark: SparkSession, path: str, registry: DetectorRegistry
) -> Detector:
    """Register a fitted pipeline as the latest detector and return it, reloaded from the registry."""
    registry.save(detector_from_pipeline(spark, path))
    return registry.newest()


def export_all(
    spark: SparkSession, registry: DetectorRegistry, path: str
) -> dict[int, str]:
    """Export each saved detector to its own subdirectory and return the paths, keyed by detector ID."""
    export_paths = {}
    for detector in registry.history():
        export_paths[detector.detector_id] = f"{path}/detector-{detector.detector_id}"
        export_detector(spark, detector, export_paths[detector.detector_id])
    return export_paths


def score_with_export(flows: DataFrame, path: str) -> DataFrame:
    """Add ``anomaly_probability`` and ``prediction`` using an exported MLlib pipeline. Features must be finite."""
    scored_df = PipelineModel.load(path).transform(flows)
    return scored_df.withColumn(
        "anomaly_probability",
        vector_to_array("probability")[CLASS_NAMES.index(ANOMALY)],
    )
