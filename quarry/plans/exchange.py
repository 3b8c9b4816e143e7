"""Exchange of tables with other systems as CSV files that lose nothing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.plans.common import table
from quarry.session import scratch_path
from quarry.sources.files import FileStore

#: NULL is written as \N. In strings, a backslash, line feed or carriage return is written as \\, \n or \r, so
#: NULL is never mistaken, every row is one line, and large files can be read in pieces.
CSV_OPTIONS = {"header": "true", "nullValue": r"\N", "quote": '"', "escape": '"', "positiveInf": "Infinity",
               "negativeInf": "-Infinity"}
ESCAPES = (("\\", r"\\"), ("\n", r"\n"), ("\r", r"\r"))


def escaped(text: Column) -> Column:
    for character, code in ESCAPES:
        text = F.replace(text, F.lit(character), F.lit(code))
    return text


def unescaped(text: Column) -> Column:
    # Between double backslashes, every remaining backslash starts a code of its own.
    parts = F.split(text, r"\\\\")
    return F.array_join(F.transform(parts, lambda x: F.replace(
        F.replace(x, F.lit(r"\n"), F.lit("\n")), F.lit(r"\r"), F.lit("\r"))), "\\")


def _strings(df: DataFrame, change) -> DataFrame:
    return df.select(*[change(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.StringType) else f.name
                       for f in df.schema.fields])


def write_csv(df: DataFrame, store: FileStore, path: str) -> str:
    """Write ``df`` as CSV files with a header line, replacing earlier files."""
    return store.write(_strings(df, escaped), path, format="csv", mode="overwrite", options=CSV_OPTIONS)


def scan_csv(spark: SparkSession, store: FileStore, path: str, schema: T.StructType) -> DataFrame:
    """Read files of ``write_csv`` with a declared schema; a line that does not fit it fails the job."""
    options = {**CSV_OPTIONS, "mode": "FAILFAST", "enforceSchema": "false"}
    return _strings(store.read(spark, path, format="csv", schema=schema, options=options), unescaped)


def sales_csv_exchange(spark: SparkSession, root: str) -> DataFrame:
    """The raw sale lines after a trip through CSV files."""
    raw = table(spark, root, "raw_transactions")
    store = FileStore(scratch_path(spark, "csv_exchange"))
    write_csv(raw, store, "sales")
    return scan_csv(spark, store, "sales", raw.schema)


SALES_CSV_EXCHANGE_SQL = "SELECT * FROM raw_transactions"
