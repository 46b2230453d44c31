"""Readers for raw files: JSON-lines trees, delimited text and ``code = 'label'`` lists.

All readers take an explicit schema where the format allows one, so Spark plans the scan without
an inference pass, prunes unread columns and splits large files across tasks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starlathe.functions.calendar import epoch_millis
from starlathe.functions.text import clean_label, split_once, strip_outer


def json_tree_scan(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """Every ``*.json`` file at any depth below ``root``, read as JSON lines with ``schema``."""
    return (
        spark.read.schema(schema)
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.json")
        .json(root)
    )


def json_records_with_position(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """Every JSON-lines record of the ``*.json`` files below ``root``, with its file and its
    0-based position among that file's records (blank lines are not records).

    Each file is read whole into one row and split into lines, so the position is exact; a
    single file must therefore fit in one task, as small per-song and per-day files do.
    """
    files = (
        spark.read.option("wholetext", "true")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.json")
        .text(root)
        .select(F.col("_metadata.file_path").alias("source_file"), "value")
    )
    lines = files.select(
        "source_file", F.posexplode(F.split(F.col("value"), "\r?\n")).alias("pos", "line")
    ).where(F.trim("line") != "")
    ordinal = F.row_number().over(Window.partitionBy("source_file").orderBy("pos")) - 1
    records = lines.select("source_file", ordinal.alias("source_row"), F.from_json("line", schema).alias("r"))
    return records.select("r.*", "source_file", "source_row")


def first_record_per_file(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """Only the first record of each JSON file below ``root``."""
    return json_records_with_position(spark, root, schema).where(F.col("source_row") == 0).drop(
        "source_file", "source_row"
    )


def json_glob_scan(spark: SparkSession, pattern: str, schema: T.StructType | None = None) -> DataFrame:
    """JSON lines matching a fixed-depth glob such as ``song_data/*/*/*/*.json``.

    Without a schema Spark infers one, which costs an extra pass; pass one for repeated runs.
    """
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.json(pattern)


def _as_text_schema(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])


def json_load_by_name(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Bulk-load JSON lines into typed columns, matching keys to column names exactly.

    Fields are read as text first and then converted with ``try_cast``: a typed JSON read would
    turn ``"39"`` into NULL for an int column, while the text read keeps it and the cast parses it.
    Values that do not parse become NULL instead of failing the load.
    """
    raw = spark.read.schema(_as_text_schema(schema)).option("dropFieldIfAllNull", "false").json(path)
    return raw.select([F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields])


def json_load_by_paths(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    json_paths: Sequence[str],
    epoch_millis_columns: Sequence[str] = (),
) -> DataFrame:
    """Bulk-load JSON lines through an ordered list of JSON paths, one per schema column.

    ``json_paths[i]`` (for example ``"$['userId']"``) feeds column ``schema[i]``.  Columns named in
    ``epoch_millis_columns`` hold epoch milliseconds and are decoded to timestamps while loading.
    """
    if len(json_paths) != len(schema.fields):
        raise ValueError("one JSON path per column is required")
    lines = spark.read.text(path)
    cols: list[Column] = []
    for field, jpath in zip(schema.fields, json_paths):
        text = F.get_json_object(F.col("value"), jpath)
        if field.name in epoch_millis_columns:
            cols.append(epoch_millis(text.try_cast("bigint")).alias(field.name))
        else:
            cols.append(text.try_cast(field.dataType).alias(field.name))
    return lines.select(cols)


def period_scan(spark: SparkSession, template: str, schema: T.StructType, **params: object) -> DataFrame:
    """Read only the slice of a dated folder tree that one run covers.

    ``template`` is filled from the run parameters, for example
    ``"s3://bucket/log_data/{year}/{month:02d}"`` with ``year=2018, month=11``.
    """
    return json_tree_scan(spark, template.format(**params), schema)


def csv_multi_scan(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """All headed CSV files of a folder as one table; quoted fields may hold commas and quotes."""
    return (
        spark.read.schema(schema)
        .option("header", "true")
        .option("escape", '"')
        .option("multiLine", "true")
        .option("encoding", "UTF-8")
        .csv(folder)
    )


def csv_delimited_scan(spark: SparkSession, path: str, sep: str = ",", schema: T.StructType | None = None) -> DataFrame:
    """A headed CSV split on ``sep`` (``;`` or ``,``); all columns are text unless a schema is given."""
    reader = spark.read.option("header", "true").option("sep", sep).option("escape", '"')
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def code_list_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of a code-list text file, one row per line in column ``value``."""
    return spark.read.text(path)


def code_label_pairs(lines: DataFrame, int_codes: bool = False) -> DataFrame:
    """``code = 'label'`` lines to ``(code, label)``, split at the first ``=``.

    The code loses its outer whitespace and then its quotes (a code written ``'CP '`` keeps the
    inner space); the label loses its quotes and its outer whitespace.  With ``int_codes`` the code
    is parsed as an int with its quotes, NULL when it is not one.
    """
    before, after = split_once(F.col("value"), "=")
    code = strip_outer(before)
    code = code.try_cast("int") if int_codes else F.replace(code, F.lit("'"), F.lit(""))
    return lines.select(code.alias("code"), clean_label(after).alias("label"))


def literal_table(spark: SparkSession, rows: Sequence[tuple], ddl: str) -> DataFrame:
    """A small table from listed rows, typed by a DDL string such as ``"id int, label string"``."""
    return spark.createDataFrame(list(rows), ddl)


def jdbc_read(spark: SparkSession, url: str, table: str, properties: Mapping[str, str] | None = None) -> DataFrame:
    """Read a relational table over JDBC."""
    return spark.read.jdbc(url, table, properties=dict(properties or {}))
