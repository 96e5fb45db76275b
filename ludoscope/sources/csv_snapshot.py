"""Read the sales snapshot from CSV text into typed columns.

Columns are bound by header name, not position, so the file's column order
does not matter. Quoted text is kept verbatim (commas, doubled quotes, edge
spaces, tabs and non-ASCII letters); the null token marks missing values.
The reader splits the file across tasks like any CSV scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ludoscope.sources.tables import SALES_COLUMNS, SALES_TEXT_COLUMNS

NULL_TOKEN = "N/A"
#: One field with the comma before it. Possessive, so that long texts don't recurse.
FIELD = r',("(?:[^"]++|"")*+"|[^,]*+)'


class MissingColumnError(ValueError):
    """The CSV header lacks a column the snapshot must have."""


def read_sales_csv(spark: SparkSession, path: str, null_token: str = NULL_TOKEN) -> DataFrame:
    """The 16 snapshot columns from a headed CSV, text as text, numbers as double.

    Raises MissingColumnError when a header name is missing.
    """
    lines = spark.read.text(path)
    header = lines.first()
    names = [] if header is None else [
        n.strip('"') for n in lines.where(F.col("value") == header["value"]).limit(1)
        .select(_fields(F.col("value"))).first()[0]]
    missing = [c for c in SALES_COLUMNS if c not in names]
    if missing:
        raise MissingColumnError(f"CSV header lacks {', '.join(missing)}")
    rows = lines.where((F.col("value") != header["value"]) & (F.col("value") != "")) \
        .select(_fields(F.col("value")).alias("fields"), "value") \
        .select(F.when(F.size("fields") == len(names), F.col("fields")).otherwise(F.raise_error(
            F.concat(F.lit("Malformed CSV line: "), F.col("value")))).alias("fields"))

    def value(name: str) -> Column:
        field = F.col("fields")[names.index(name)]
        text = F.when(F.startswith(field, F.lit('"')), F.replace(
            F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"'))) \
            .when(~field.isin("", null_token), field)
        return (text if name in SALES_TEXT_COLUMNS else text.try_cast("double")).alias(name)

    return rows.select(*[value(c) for c in SALES_COLUMNS])


def _fields(line: Column) -> Column:
    """The fields of a line as written, quotes included."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD), F.lit(1))
