"""Write and read CSV folders without losing values.

Spark's CSV defaults trim white space on write and read an empty string back as null.
The options here keep leading and trailing white space, quote and escape with ``"``, write
one header line per file, and tell an empty string (written as ``""``) from a null
(written as nothing). Reading always uses a declared schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from harmonia.functions.inference import date_counts, found_type, type_counts

# A file is read by one task, so its size must not follow the size of what a task wrote.
FILE_ROWS = 500_000

# Stands in for a quoted empty field while reading; mapped back to "" right after. U+FFFF is no
# character, so no text holds it.
_EMPTY_MARK = "\u0000\uffff"

_COMMON = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str, replace: bool = False) -> None:
    """Write ``df`` as a folder of CSV files, each with a header line and at most ``FILE_ROWS``
    rows. Fails if ``path`` exists, unless it is to be replaced."""
    writer = df.write.mode("overwrite" if replace else "errorifexists").options(**_COMMON)
    writer.option("emptyValue", '""').option("maxRecordsPerFile", FILE_ROWS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV folder written by :func:`write_csv` with a declared schema.

    Records may span lines (quoted line breaks), so each file is read by one task; the
    parallelism is the number of files written, which grows with the rows.
    """
    raw = (
        spark.read.schema(schema)
        .options(**_COMMON)
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .option("emptyValue", _EMPTY_MARK)
        .csv(path)
    )
    cols = []
    for f in schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.StringType):
            c = F.when(c == F.lit(_EMPTY_MARK), F.lit("")).otherwise(c)
        cols.append(c.alias(f.name))
    return raw.select(*cols)


def read_csv_inferred(
    spark: SparkSession, path: str, na_tokens: tuple[str, ...] = ()
) -> DataFrame:
    """Read CSV files whose schema is not known, inferring column types from the text.

    Fields that are empty or exactly one of ``na_tokens`` are null before types are inferred, so
    ``1``, ``NA`` and ``7`` make a number column. A column gets the narrowest type of int, bigint,
    double, boolean, date and timestamp that all its values have, else it stays text. Inference
    costs an extra pass over the files and changes with the data; prefer :func:`read_csv` with a
    declared schema.
    """
    raw = null_tokens(spark.read.options(**_COMMON).csv(path), ("", *na_tokens))
    texts = [F.col("`" + c.replace("`", "``") + "`") for c in raw.columns]
    counts = raw.agg(*[F.struct(*type_counts(t), *date_counts(t)).alias(f"c{i}") for i, t in enumerate(texts)])
    kinds = counts.select(*[found_type(f"c{i}.", dates=True) for i in range(len(texts))]).first()
    return raw.select(*[t.cast(kind).alias(name) for t, kind, name in zip(texts, kinds, raw.columns)])


def null_tokens(df: DataFrame, na_tokens: tuple[str, ...]) -> DataFrame:
    """String columns with the given tokens (compared exactly) turned into null."""
    if not na_tokens:
        return df
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.StringType):
            c = F.when(~c.isin(*na_tokens), c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def write_and_read_back(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` as CSV and return what the files hold, read with its schema."""
    write_csv(df, path)
    return read_csv(spark, path, df.schema)
