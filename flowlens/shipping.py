"""Makes this package importable in the executors' Python workers."""

import io
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from flowlens.sources.storage import Folder, get_working_folder

_PACKAGE_DIR = Path(__file__).parent
_shipped_app_ids: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Zip the package source and distribute it to the executors, once per application.

    This is a no-op if the package was imported from an archive, since ``--py-files`` has already distributed it.
    """
    app_id = spark.sparkContext.applicationId
    if app_id in _shipped_app_ids or not _PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source_file in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                source_file.relative_to(_PACKAGE_DIR.parent).as_posix(),
                source_file.read_bytes(),
            )
    working_folder = get_working_folder(spark)
    name = working_folder.new_temporary("flowlens-code")
    archive_folder = Folder(spark, working_folder.child(name))
    archive_folder.write_bytes(f"{name}.zip", buffer.getvalue())
    spark.sparkContext.addPyFile(archive_folder.uri(f"{name}.zip"))
    _shipped_app_ids.add(app_id)
