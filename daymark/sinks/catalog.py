"""Register Parquet folders as external tables in the Spark catalog."""

import json
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from daymark.functions.quoting import quote_identifier, text_literal
from daymark.sinks.workspace import unique_name, new_work_folder
from daymark.sources import files

DEFAULT_DATABASE = "default"


@dataclass(frozen=True)
class TableLocation:
    """The storage path and catalog identifier of a table."""

    folder: str
    database: str
    table: str

    @classmethod
    def scratch(cls, spark: SparkSession, prefix: str) -> "TableLocation":
        """Return a unique location in the shared work folder, for use when none is specified."""
        return cls(
            new_work_folder(spark, prefix), DEFAULT_DATABASE, unique_name(prefix)
        )

    @property
    def name(self) -> str:
        """The quoted, database-qualified table name, for use in SQL."""
        return f"{quote_identifier(self.database)}.{quote_identifier(self.table)}"


def register_table(
    spark: SparkSession, location: TableLocation, schema: StructType, *partition_by: str
) -> None:
    """Register the folder as an external Parquet table if the table does not exist.

    An existing table keeps its schema. Raises ``ValueError`` if it is not external, or has a
    different location or different partition columns.
    """
    folder = files.qualify_path(spark, location.folder)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_identifier(location.database)}")
    if not spark.catalog.tableExists(location.name):
        files.make_folder(spark, folder)
        spark.sql(
            f"CREATE TABLE {location.name} ({schema.toNullable().toDDL()}) USING parquet "
            f"PARTITIONED BY ({', '.join(partition_by)}) LOCATION {text_literal(folder)}"
        )
        return
    metadata = json.loads(
        spark.sql(f"DESCRIBE EXTENDED {location.name} AS JSON").first()[0]
    )
    if (
        metadata["type"] != "EXTERNAL"
        or files.qualify_path(spark, metadata["location"]) != folder
    ):
        raise ValueError(
            f"{location.name} exists and is not an external table at {folder}"
        )
    if metadata.get("partition_columns") != list(partition_by):
        raise ValueError(
            f"{location.name} is not partitioned by {', '.join(partition_by)}"
        )
