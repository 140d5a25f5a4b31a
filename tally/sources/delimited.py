"""Delimited text files (CSV, pipe-separated) with a header row.

Reads take a declared schema; types are inferred only when none is given,
since inference costs an extra pass over the data.  Rows that do not fit the
schema can be split off into a quarantine frame with their file and raw text
instead of silently turning into NULLs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

_CORRUPT = "_corrupt_record"
# ISO text to the microsecond, with and without a zone offset.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
TIMESTAMP_NTZ_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
# Stands for NULL while parsing; see read_delimited.
NULL_MARKER = "\u0000"


@dataclass
class Loaded:
    """Rows that parsed, and rows that did not (file name and raw text)."""

    rows: DataFrame
    rejected: DataFrame


def read_delimited(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType | str | None = None,
    sep: str = ",",
    header: bool = True,
    multi_line: bool = False,
    **options: str,
) -> DataFrame:
    """Read delimited files with a header row.

    Without ``schema`` the column names come from the header and types are
    inferred.  Quoting follows RFC 4180 (a doubled quote inside a quoted
    field).  Many tasks share a large file, cut at line breaks.  Fields that
    hold line breaks themselves need ``multi_line``, which takes one task per file.
    An empty unquoted field reads as NULL and a quoted empty field as ''.
    """
    reader = spark.read.option("header", header).option("sep", sep).option("escape", '"')
    # An unquoted empty field is NULL and a quoted empty field is ''.  The
    # reader's null marker must differ from '' for the two to stay apart, so
    # it is a control character that text columns do not hold.
    reader = reader.option("nullValue", NULL_MARKER).option("emptyValue", "")
    reader = reader.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
    reader = reader.option("timestampFormat", TIMESTAMP_FORMAT)
    reader = reader.option("timestampNTZFormat", TIMESTAMP_NTZ_FORMAT)
    reader = reader.option("multiLine", multi_line)
    for key, value in options.items():
        reader = reader.option(key, value)
    if schema is None:
        reader = reader.option("inferSchema", True)
    else:
        reader = reader.schema(schema)
    return reader.csv(path)


def read_delimited_checked(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType | str,
    staging: str,
    sep: str = ",",
    multi_line: bool = False,
    **options: str,
) -> Loaded:
    """Read with ``schema`` and split off the rows that do not fit it.

    A row fails when a field does not parse as its declared type or the
    field count is wrong.  Failed rows go to ``rejected`` with the file they
    came from and their raw text; they never reach ``rows``.  The files are
    parsed once, into the new Parquet folder ``staging``, and both outputs
    read from there.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    with_raw = StructType(list(schema.fields) + [StructField(_CORRUPT, StringType())])
    parsed = read_delimited(
        spark,
        path,
        schema=with_raw,
        sep=sep,
        multi_line=multi_line,
        mode="PERMISSIVE",
        columnNameOfCorruptRecord=_CORRUPT,
        **options,
    ).select(*[f.name for f in with_raw.fields], F.col("_metadata.file_path").alias("_source_file"))
    parsed.write.mode("errorifexists").parquet(staging)
    staged = spark.read.parquet(staging)
    bad = F.col(_CORRUPT).isNotNull()
    rows = staged.filter(~bad).drop(_CORRUPT, "_source_file")
    rejected = staged.filter(bad).select(F.col("_source_file").alias("file"), F.col(_CORRUPT).alias("raw"))
    return Loaded(rows=rows, rejected=rejected)


def write_delimited(
    df: DataFrame,
    path: str,
    sep: str = ",",
    header: bool = True,
    single_file: bool = False,
) -> None:
    """Write ``df`` as delimited text with a header; fails if ``path`` exists.

    Fields holding the separator or quotes are quoted and inner quotes are
    doubled.  NULL is written as an empty unquoted field and '' as a quoted
    empty field, so both survive a round trip through :func:`read_delimited`.
    """
    out = df.coalesce(1) if single_file else df
    (
        out.write.mode("errorifexists")
        .option("header", header)
        .option("sep", sep)
        .option("escape", '"')
        .option("quoteAll", False)
        .option("emptyValue", '""')
        .option("nullValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .option("timestampNTZFormat", TIMESTAMP_NTZ_FORMAT)
        .csv(path)
    )
