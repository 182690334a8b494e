"""CSV files on any Hadoop-compatible path, read and written with Spark's CSV source.

Dialect: comma separator, ``"`` quotes with doubled quotes inside (the
escape character is the quote itself, not a backslash), a header line,
line breaks allowed inside quotes.  White space is never trimmed.  With
``multi_line`` a file is read by one task (a quoted line break can sit
anywhere); without it large files split across tasks.

For per-file malformed-record budgets, line numbers and a quarantine, list
the files with :func:`marketstar.sources.landing.read_landing_area` and parse
them with :func:`marketstar.sources.csv_text.parse_export`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DIALECT = {
    "sep": ",", "quote": '"', "escape": '"', "header": "true",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             multi_line: bool = True) -> DataFrame:
    """Read CSV files with a declared schema, or with inferred types when none is given.

    Inferred 32-bit integers are widened to bigint, so counts and sizes do
    not overflow later arithmetic.
    """
    reader = spark.read.options(**DIALECT).option("multiLine", str(multi_line).lower())
    if schema is not None:
        return reader.schema(schema).csv(path)
    df = reader.option("inferSchema", "true").csv(path)
    return df.select(*[F.col(f"`{f.name}`").cast("bigint").alias(f.name)
                       if isinstance(f.dataType, (T.IntegerType, T.ShortType, T.ByteType))
                       else F.col(f"`{f.name}`") for f in df.schema.fields])


def read_csv_positional(spark: SparkSession, path: str, names: Sequence[str],
                        multi_line: bool = True) -> DataFrame:
    """Read all-text CSV files by position: the header is skipped and its names ignored."""
    schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
    return read_csv(spark, path, schema, multi_line)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` as CSV files in the same dialect (header, doubled quotes, no trimming)."""
    df.write.options(**DIALECT).mode(mode).csv(path)
