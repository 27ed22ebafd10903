"""Delimited-file scans and sinks.

The CSV dialect is the one that survives a round trip of dirty text: fields are
quoted when they hold the separator, quotes or line breaks, quotes are doubled,
surrounding white space is kept, NULL is an empty field and empty text is ``""``.
``multiline`` is needed only when values hold line breaks; it stops Spark from
splitting a single file across tasks, so large inputs should arrive as many parts.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Field values that the product dump uses for a missing value.
DUMP_NULL_TOKENS = ("NA", "n/a", "null", "")

# Marker a quoted empty field is read as, so it stays apart from NULL (an unquoted empty field).
_EMPTY_MARK = "\u0001"

_DIALECT = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nanValue": "NaN",
    "positiveInf": "Infinity",
    "negativeInf": "-Infinity",
}


def _restore_empty(df: DataFrame) -> DataFrame:
    """Turn the quoted-empty marker back into empty text in every string column.

    A quoted blank header gets Spark's name for a blank header, ``_c<position>``.
    """
    names = {c: f"_c{i}" for i, c in enumerate(df.columns) if c == _EMPTY_MARK}
    if names:
        df = df.toDF(*[names.get(c, c) for c in df.columns])
    fixed = {
        f.name: F.when(F.col(f"`{f.name}`") == _EMPTY_MARK, F.lit("")).otherwise(F.col(f"`{f.name}`"))
        for f in df.schema.fields
        if isinstance(f.dataType, T.StringType)
    }
    return df.withColumns(fixed) if fixed else df


def _reader(spark: SparkSession, sep: str, multiline: bool, header: bool = True):
    reader = spark.read.options(**_DIALECT).option("header", header).option("sep", sep)
    return reader.option("multiLine", multiline).option("mode", "FAILFAST").option("emptyValue", _EMPTY_MARK)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def csv_scan(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    *,
    infer: bool = False,
    header: bool = True,
    sep: str = ",",
    multiline: bool = True,
) -> DataFrame:
    """Read a headed delimited file or folder of parts.

    With ``schema`` the columns take its names and types in file order. Without
    one, every column is text named by the header (a blank header becomes
    ``_c0``), unless ``infer`` asks for a type-inference pass over the data.
    """
    reader = _reader(spark, sep, multiline, header)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", infer)
    return _restore_empty(reader.csv(path))


def dataset_scan(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    *,
    sep: str = ",",
    multiline: bool = True,
    suffix: str = "*.csv",
) -> DataFrame:
    """Read every part of a stage folder (or one file), skipping markers and checksums.

    Spark already hides names starting with ``_`` or ``.``; the suffix filter also
    skips any other stray files, so only real parts are read.
    """
    reader = _reader(spark, sep, multiline).option("pathGlobFilter", suffix)
    if schema is not None:
        reader = reader.schema(schema)
    return _restore_empty(reader.csv(path))


def tsv_scan(
    spark: SparkSession,
    path: str,
    columns: T.StructType,
    *,
    null_tokens: Iterable[str] = DUMP_NULL_TOKENS,
    multiline: bool = True,
) -> DataFrame:
    """Read named columns of a wide tab-separated dump with their declared types.

    Columns are matched by header name, so the file may hold any others in any
    order. Fields equal to one of ``null_tokens`` become NULL; numbers are then
    read from the remaining text (``NaN`` stays NaN).
    """
    tokens = list(null_tokens)
    raw = csv_scan(spark, path, header=True, sep="\t", multiline=multiline)
    out = []
    for field in columns.fields:
        value = F.when(~F.col(f"`{field.name}`").isin(tokens), F.col(f"`{field.name}`"))
        if not isinstance(field.dataType, T.StringType):
            value = value.try_cast(field.dataType)
        out.append(value.alias(field.name))
    return raw.select(*out)


def csv_sink(
    df: DataFrame,
    path: str,
    *,
    sep: str = ",",
    parts: int | None = None,
    overwrite: bool = False,
) -> str:
    """Write ``df`` as a folder of headed delimited parts and return the path.

    Parts are written in parallel from the existing partitions; ``parts`` asks for
    a fixed number (a round-robin shuffle). The folder must not exist unless
    ``overwrite`` is given explicitly for a folder the caller owns.
    """
    if parts is not None:
        df = df.repartition(parts)
    writer = df.write.options(**_DIALECT).option("header", True).option("sep", sep)
    writer.mode("overwrite" if overwrite else "errorifexists").csv(path)
    return path


def tsv_sink(df: DataFrame, path: str, *, parts: int | None = None) -> str:
    """Write ``df`` as headed tab-separated parts, quoting fields with tabs, quotes or line breaks."""
    return csv_sink(df, path, sep="\t", parts=parts)


def csv_sink_indexed(df: DataFrame, path: str, index_col: str, *, parts: int | None = None) -> str:
    """Write a CSV led by a row-index column under a blank header, as pandas exports do."""
    rest = [c for c in df.columns if c != index_col]
    led = df.select(F.col(index_col).alias(""), *rest)
    return csv_sink(led, path, parts=parts)
