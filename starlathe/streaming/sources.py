"""Streaming readers of the input tables and a runner that drives a query to completion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from starlathe import schemas
from starlathe.session import use_utc
from starlathe.sources.storage import path_exists
from starlathe.sources.tables import table_path


# Where streaming state is kept: on the executors' disks rather than in their memory.
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
# Each state partition would otherwise claim some megabytes of disk in advance, however little it holds.
CLAIM_DISK = "spark.sql.streaming.stateStore.rocksdb.allowFAllocate"


def stream_table(
    spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read input table ``name`` as a stream of Parquet files with its declared schema.

    A table stored as a folder is streamed file by file as files appear in it.  A table stored
    as one file is streamed from its parent folder, filtered to that file's name, since the
    file source watches folders.
    """
    return stream_files(spark, table_path(tables_dir, name), schemas.INPUTS[name], max_files_per_trigger)


def stream_files(
    spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read the Parquet file or folder at ``path`` as a stream, with streaming state kept on disk."""
    use_utc(spark)
    spark.conf.set(STATE_STORE, ON_DISK)
    spark.conf.set(CLAIM_DISK, "false")
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_dir(spark, path):
        return reader.parquet(path)
    folder, file_name = path.rsplit("/", 1)
    return reader.option("pathGlobFilter", file_name).parquet(folder)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return path_exists(spark, path) and fs.getFileStatus(hpath).isDirectory()


def run_available(writer: DataStreamWriter, checkpoint: str, path: str | None = None) -> StreamingQuery:
    """Process every input file not yet recorded in ``checkpoint`` and stop.

    Progress is committed per micro-batch, so a run that is stopped or loses executors resumes
    from the last committed batch on the next call.
    """
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    started = query.start(path) if path else query.start()
    started.awaitTermination()
    return started
