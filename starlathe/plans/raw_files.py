"""Intake of raw file lines: JSON log and song files and CSV event files become typed or text rows,
and every broken line is stored with the reason it was set aside."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starlathe import schemas
from starlathe.plans.common import is_play
from starlathe.session import work_dir
from starlathe.sources.storage import Tally, replace_table
from starlathe.sources.tables import Tables

# A CSV field: in double quotes, where two stand for one, or without any at its start.
CSV_FIELD = r'(?:"(?:[^"]|"")*+"(?=,|$)|(?!")[^,]*+)'

# Fields without which a log line is no event.
EVENT_KEYS = {"ts": T.LongType(), "sessionId": T.IntegerType(), "itemInSession": T.IntegerType()}


def json_fields(line: Column) -> Column:
    """The fields of a line that holds exactly one JSON object, as text by key; NULL for any other.

    The line is read as the first element of a list whose second one is named by the line's digest.
    No line can hold that name itself, so it shows whether the line ends where its object does."""
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    end = F.md5(line)
    values = F.from_json(F.concat(F.lit("["), line, F.lit(',{"'), end, F.lit('":""}]')), "array<map<string,string>>", strict)
    whole = (F.size(values) == 2) & F.map_contains_key(F.get(values, F.lit(1)), end)
    return F.when(line.rlike(r"^\s*\{") & whole, F.get(values, F.lit(0)))


def typed(text: Column, kind: T.DataType) -> Column:
    """A field's text as ``kind``, NULL if it doesn't fit.  A whole number may have a zero fraction."""
    if isinstance(kind, (T.IntegerType, T.LongType)):
        number = text.try_cast("decimal(38,9)")
        return F.when(number == F.floor(number), number.try_cast(kind))
    return text.try_cast(kind)


def _filled(lines: DataFrame) -> DataFrame:
    return lines.where(F.trim(F.regexp_replace("value", r"\s", "")) != "")


def _split(lines: DataFrame, reason: Column, root: str, name: str) -> DataFrame:
    """Store the lines that have a reason as rejected, and return the others; blank lines go."""
    judged = _filled(lines).withColumn("reason", reason)
    rejected = judged.where("reason is not null").select("file", "line_id", "reason")
    replace_table(lines.sparkSession, rejected, root, f"{name}_rejected")
    return judged.where("reason is null")


def _staged(rows: DataFrame, root: str, name: str, tally: Tally | None = None) -> DataFrame:
    folder = replace_table(rows.sparkSession, rows, root, name, tally=tally)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def _json_lines(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return Tables(spark, tables_dir)(name).withColumn("fields", json_fields(F.col("value")))


def _event_fault() -> Column:
    """Why a log line is no event; NULL for a good one."""
    fault = F.when(F.col("fields").isNull(), "not one JSON object")
    for key, kind in EVENT_KEYS.items():
        fault = fault.when(typed(F.col("fields")[key], kind).isNull(), f"no whole number in {key}")
    return fault


def _event_columns(*names: str) -> list[Column]:
    """Fields of a log line as typed in staging."""
    kinds = {f.name: f.dataType for f in schemas.STAGED_ACTIVITY_LOG}
    return [
        F.timestamp_millis(typed(F.col("fields")["ts"], T.LongType())).alias("ts") if name == "ts"
        else typed(F.col("fields")[name], kinds[name]).alias(name)
        for name in names or kinds
    ]


def log_file_intake(spark: SparkSession, tables_dir: str, out_root: str | None = None, tally: Tally | None = None) -> DataFrame:
    """One typed event for every good line of the JSON log files, with its line and file.

    A good line is one JSON object whose ts, sessionId and itemInSession are whole numbers.  Both
    staging tables, events and rejected lines, are replaced."""
    root = out_root or work_dir(spark, "log_intake")
    good = _split(_json_lines(spark, tables_dir, "log_file_lines"), _event_fault(), root, "staging_events")
    return _staged(good.select("line_id", "file", *_event_columns()), root, "staging_events", tally)


def _song_record() -> Column:
    return F.struct(*(typed(F.col("fields")[f.name], f.dataType).alias(f.name) for f in schemas.STAGED_SONG_RECORDS))


def _good_song_lines(spark: SparkSession, tables_dir: str, root: str) -> DataFrame:
    lines = _json_lines(spark, tables_dir, "song_file_lines")
    good = _split(lines, F.when(F.col("fields").isNull(), "not one JSON object"), root, "staging_songs")
    return good.select("line_id", "file", _song_record().alias("record"))


def song_file_intake(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """The first good record of every JSON song file, typed; both staging tables are replaced."""
    root = out_root or work_dir(spark, "song_intake")
    first = _good_song_lines(spark, tables_dir, root).groupBy("file").agg(F.min_by("record", "line_id").alias("record"))
    return _staged(first.select("file", "record.*"), root, "staging_songs")


def song_line_intake(spark: SparkSession, tables_dir: str, root: str, tally: Tally | None = None) -> DataFrame:
    """Every good record of the JSON song files, typed, with its line and file; both staging tables are
    replaced."""
    good = _good_song_lines(spark, tables_dir, root)
    return _staged(good.select("line_id", "file", "record.*"), root, "staging_songs", tally)


def event_file_intake(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Every line of the CSV event files but headers, blank and broken ones, as text columns."""
    root = out_root or work_dir(spark, "event_intake")
    names = schemas.INPUTS["event_csv_rows"].fieldNames()
    lines = Tables(spark, tables_dir)("event_file_lines")
    headers = lines.groupBy("file").agg(F.min("line_id").alias("line_id"))
    whole = f"^{CSV_FIELD}(?:,{CSV_FIELD}){{{len(names) - 1}}}$"
    reason = F.when(~F.col("value").rlike(whole), f"not {len(names)} fields")
    good = _split(lines.join(headers, ["file", "line_id"], "left_anti"), reason, root, "event_lines")
    # A comma before the first field lets every match start with one, also that of an empty first field.
    fields = F.regexp_extract_all(F.concat(F.lit(","), F.col("value")), F.lit(f",({CSV_FIELD})"), F.lit(1))

    def text(field: Column) -> Column:
        inner = F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
        return F.when(field.startswith('"'), inner).otherwise(field)

    rows = good.select("line_id", "file", F.transform(fields, text).alias("fields"))
    return rows.select("line_id", "file", *(F.get("fields", F.lit(i)).alias(n) for i, n in enumerate(names)))


def with_line_position(lines: DataFrame, slice_ids: int = 10_000) -> DataFrame:
    """Add ``position``, how many of the given lines of the same file have a smaller ``line_id``.

    A file can be of any size: its lines are numbered within slices of ``slice_ids`` line ids, and each
    slice starts at the sum of the counts of those before it."""
    sliced = lines.withColumn("_slice", F.floor(F.col("line_id") / slice_ids))
    counts = sliced.groupBy("file", "_slice").agg(F.count("*").alias("_lines"))
    before = Window.partitionBy("file").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("file", "_slice", F.coalesce(F.sum("_lines").over(before), F.lit(0)).alias("_start"))
    within = F.row_number().over(Window.partitionBy("file", "_slice").orderBy("line_id")) - 1
    numbered = sliced.withColumn("_within", within).join(starts, ["file", "_slice"])
    return numbered.withColumn("position", F.col("_start") + F.col("_within")).select(*lines.columns, "position")


def raw_play_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every play of the JSON log files with its position among the lines of its file.

    All lines count but blank ones, also broken lines and other events, so a play can be found again in
    its file.  Positions start at 0 in every file."""
    lines = _json_lines(spark, tables_dir, "log_file_lines")
    fields = _event_columns("page", "sessionId", "itemInSession", "ts")
    read = _filled(lines).select("file", "line_id", _event_fault().isNull().alias("good"), *fields)
    return with_line_position(read).where(F.col("good") & is_play()).select(
        "file", F.col("position").alias("songplay_id"), "line_id", F.col("sessionId").alias("session_id"),
        F.col("itemInSession").alias("item_in_session"), F.col("ts").alias("start_time"),
    )
