"""Distribute this package to executors so that their Python workers can import it."""

import io
import weakref
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from starsift.sources.files import Files
from starsift.workspace import new_folder

_shipped_contexts = weakref.WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Distribute the package sources to all current and future executors, once per application.

    Skipped if the package was imported from an archive, as ``--py-files`` already distributed it.
    """
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    if sc in _shipped_contexts or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.write(source, source.relative_to(package_dir.parent))
    fs = Files(spark)
    path = fs.qualified(f"{new_folder(spark, 'package')}/starsift-sources.zip")
    with fs.publishing(path) as stream:
        stream.write(buffer.getvalue())
    sc.addPyFile(path)
    _shipped_contexts.add(sc)
