"""Task-side I/O for file formats that Spark does not write natively.

Each task attempt writes uniquely named files and returns one metadata row per file. Spark commits
those rows as the folder's manifest, and readers only open the files it lists, so output from failed
or duplicate attempts is never read. The folder must be accessible to Arrow: a shared mount, HDFS,
S3, Google Cloud Storage or Azure.
"""

from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from daymark.sinks.results import write_parquet
from daymark.sources import files

BUFFER_BYTES = 1 << 16
_MANIFEST = "manifest"


def create_output_folder(spark: SparkSession, folder: str) -> str:
    """Create an output folder and return its qualified URI. Fail if it already has a manifest."""
    if files.exists(spark, f"{folder}/{_MANIFEST}"):
        raise FileExistsError(folder)
    files.make_folder(spark, folder)
    return files.qualify_path(spark, folder)


def write_manifest(manifest: DataFrame, folder: str) -> None:
    """Run the file-writing tasks and commit their rows, one per ``file``, as the manifest."""
    write_parquet(manifest, f"{folder}/{_MANIFEST}")


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest of an output folder."""
    return spark.read.parquet(f"{folder}/{_MANIFEST}")


def repartition_by_file(manifest: DataFrame) -> DataFrame:
    """Repartition a manifest to roughly one file per task."""
    return manifest.repartitionByRange(max(manifest.count(), 1), "file")


def create_file(uri: str) -> pa.NativeFile:
    """Open a new file for writing."""
    file_system, path = _resolve_filesystem(uri)
    return file_system.open_output_stream(
        path, compression=None, buffer_size=BUFFER_BYTES
    )


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    file_system, path = _resolve_filesystem(uri)
    return file_system.open_input_file(path)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    scheme, _, location = uri.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(location, safe='/:@')}"
    )
