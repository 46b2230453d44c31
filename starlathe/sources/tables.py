"""Readers for the raw input tables stored as Parquet, one dataset per table.

Every input is read with its declared schema (see :mod:`starlathe.schemas`), so a scan never
infers types and only the columns a job selects are read from storage.  Jobs that need the
arrival order of rows ask for :func:`read_with_position`, which exposes each row's file and its
0-based position inside that file from Spark's hidden file metadata; no extra pass over the
data is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlathe import schemas
from starlathe.session import use_utc

# Names of the position columns added by read_with_position.
SOURCE_FILE = "source_file"
SOURCE_ROW = "source_row"


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` below ``tables_dir`` (a file or a folder of Parquet files)."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read input table ``name`` with its declared schema."""
    use_utc(spark)
    schema = schemas.INPUTS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(tables_dir, name))


def read_with_position(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` plus its arrival order: the file each row is stored in and its
    0-based row position within that file, counting every stored row."""
    df = read_table(spark, tables_dir, name)
    return df.select(
        "*",
        F.col("_metadata.file_path").alias(SOURCE_FILE),
        F.col("_metadata.row_index").alias(SOURCE_ROW),
    )


def arrival_order() -> list[str]:
    """Columns giving the table (arrival) order of rows read with :func:`read_with_position`."""
    return [SOURCE_FILE, SOURCE_ROW]


class Tables:
    """Lazy access to the input tables of one folder, each read with its declared schema."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = use_utc(spark)
        self.tables_dir = tables_dir

    def __call__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    def positioned(self, name: str) -> DataFrame:
        return read_with_position(self.spark, self.tables_dir, name)
