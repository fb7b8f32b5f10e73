"""Read the engine's tables from a folder of Parquet files with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.schemas import TABLES


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table by name; the schema is declared, never inferred."""
    return spark.read.schema(TABLES[name]).parquet(table_path(folder, name))


class Tables:
    """The input tables held in one folder, read lazily by name."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)


def stream_table(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A table read as a stream of the Parquet files it consists of.

    The table may be one file or a folder of part files, as for ``read_table``.
    ``folder`` may be a glob pattern, so that tables landed in several folders
    form one stream; each micro-batch holds up to ``max_files_per_trigger`` new files.
    """
    # A stream takes a folder or a pattern, not a file; this pattern fits the table's own path alone.
    path = table_path(folder, name)
    pattern = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(pattern)
