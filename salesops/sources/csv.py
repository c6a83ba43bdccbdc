"""Headed CSV in and out.

Reading takes every field as text first, turns the usual missing-value
tokens into NULL, and only then casts each column to its declared type, so a
field such as ``N/A`` in a number column reads as NULL rather than failing.
Timestamp columns can be parsed strictly: a non-empty value that is not a
timestamp fails the job.  Quoting follows RFC 4180 (inner quotes doubled)
and fields may hold line breaks.

File order can be recorded as ``row_seq``, the 1-based position of a line
among all data lines when the files are taken in path order.  It is computed
without funnelling rows through one task: each file's lines get their
position inside the file, and a small per-file table gives each file's
starting offset.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from salesops.functions.temporal import parse_timestamp_strict

# Field texts that read as missing, the set pandas treats as NaN by default.
MISSING_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# Fields may hold line breaks, so a file is read by one task: exports are cut into files of so many lines.
RECORDS_PER_FILE = 500_000

TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"

_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}


def _text_schema(names: Iterable[str]) -> StructType:
    return StructType([StructField(n, StringType(), True) for n in names])


def read_csv_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    *,
    missing_tokens: Iterable[str] = MISSING_TOKENS,
    strict_timestamps: bool = True,
    row_seq: str | None = None,
) -> DataFrame:
    """Read headed CSV at ``path`` (a file or a folder) into ``schema``.

    ``schema`` lists the columns in file order.  When ``row_seq`` names a
    column of ``schema``, that column is not read from the file but filled with
    each line's file position, from 1.
    """
    file_columns = [f.name for f in schema.fields if f.name != row_seq]
    raw = spark.read.options(**_CSV_OPTIONS).schema(_text_schema(file_columns)).csv(path)
    tokens = list(missing_tokens)
    typed = {}
    for field in schema.fields:
        if field.name == row_seq:
            continue
        text = F.col(field.name)
        text = F.when(~text.isin(tokens), text) if tokens else text
        if isinstance(field.dataType, StringType):
            value = text
        elif isinstance(field.dataType, TimestampNTZType) and strict_timestamps:
            value = parse_timestamp_strict(text, field.name)
        else:
            value = text.cast(field.dataType)
        typed[field.name] = value.alias(field.name)
    if row_seq is None:
        return raw.select(*typed.values())
    typed[row_seq] = F.col(row_seq).cast(schema[row_seq].dataType).alias(row_seq)
    return _with_file_position(raw, row_seq).select(*[typed[f.name] for f in schema.fields])


def _with_file_position(raw: DataFrame, name: str) -> DataFrame:
    """Add ``name``: the 1-based position of each line among all data lines.

    With ``multiLine`` a file is never split, and a task reads its files one
    after another, so ``monotonically_increasing_id`` numbers each file's lines
    consecutively.  The position is the file's offset plus the line's distance
    from the file's first id.
    """
    located = raw.select(
        "*",
        F.col("_metadata.file_path").alias("_file"),
        F.monotonically_increasing_id().alias("_line_id"),
    )
    files = located.groupBy("_file").agg(
        F.min("_line_id").alias("_first_id"), F.count(F.lit(1)).alias("_lines")
    )
    by_path = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    files = files.withColumn("_offset", F.coalesce(F.sum("_lines").over(by_path), F.lit(0)))
    return (
        located.join(files, "_file")
        .withColumn(name, F.col("_offset") + (F.col("_line_id") - F.col("_first_id")) + F.lit(1))
        .drop("_file", "_line_id", "_first_id", "_lines", "_offset")
    )


def write_csv_table(df: DataFrame, path: str, *, drop: Iterable[str] = ("row_seq",)) -> None:
    """Write ``df`` as a headed CSV folder at ``path``, which must not exist yet.

    The row key columns in ``drop`` are left out.  NULL is an empty field, the
    empty string is ``""``, nothing is trimmed, and zone-free timestamps are
    written as ``yyyy-MM-dd HH:mm:ss[.SSSSSS]``.  Spark's commit protocol makes
    the folder complete only once every part file is.  Nothing existing is
    ever replaced: jobs give each export a new folder and publish it (see
    ``salesops.sources.workspace.Run``).
    """
    keep = [c for c in df.columns if c not in set(drop)]
    (
        df.select(*keep)
        .write.mode("errorifexists")
        .option("header", "true")
        .option("maxRecordsPerFile", RECORDS_PER_FILE)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("timestampNTZFormat", TIMESTAMP_TEXT)
        .csv(path)
    )


def read_csv_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read back a folder written by ``write_csv_table`` with its declared types.

    Only empty fields are missing here; text such as ``N/A`` stays text.
    """
    return (
        spark.read.options(**_CSV_OPTIONS)
        .option("timestampNTZFormat", TIMESTAMP_TEXT)
        .schema(schema)
        .csv(path)
    )
