"""Distribute this package to Python workers that share no file system with the driver."""

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from ordercast.session import get_shared_dir
from ordercast.sources import files

PACKAGE_DIR = Path(__file__).resolve().parent
_LOCK = threading.Lock()


def distribute_package(spark: SparkSession) -> None:
    """Zip and ship this package to workers once per application, unless run from an archive."""
    with _LOCK:
        zip_path = f"{get_shared_dir(spark)}/{PACKAGE_DIR.name}-sources.zip"
        if not PACKAGE_DIR.is_dir() or files.exists(spark, zip_path):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in sorted(PACKAGE_DIR.rglob("*.py")):
                archive.writestr(
                    source.relative_to(PACKAGE_DIR.parent).as_posix(),
                    source.read_bytes(),
                )
        files.write_bytes(spark, zip_path, buffer.getvalue())
        spark.sparkContext.addPyFile(zip_path)
