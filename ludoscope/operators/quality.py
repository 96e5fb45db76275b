"""Data contracts: uniqueness, not-null and referential integrity checks.

Each check returns violations as a DataFrame, so a report over many tables
is one union of aggregations that Spark runs as a single job.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNIQUE = "unique"
NOT_NULL = "not_null"
RELATIONSHIPS = "relationships"


@dataclass(frozen=True)
class Check:
    """One declared contract on a column of a table."""
    table: str
    column: str
    rule: str
    parent_table: str | None = None
    parent_column: str | None = None


def null_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, null_rows) for each column, in one pass over ``df``."""
    row = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stacked = F.stack(F.lit(len(columns)), *[x for c in columns for x in (F.lit(c), F.col(c))])
    return row.select(stacked.alias("column_name", "null_rows"))


def _key_values(checks: list[Check], built: dict[str, DataFrame]) -> DataFrame:
    """Long form (table_name, column_name, value) of every checked column's
    non-null values, as text, for the unique checks."""
    parts = [built[c.table].select(F.lit(c.table).alias("table_name"),
                                   F.lit(c.column).alias("column_name"),
                                   F.col(c.column).cast("string").alias("value"))
             .where(F.col("value").isNotNull())
             for c in checks if c.rule == UNIQUE]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _all_duplicates(checks: list[Check], built: dict[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, value, occurrences) of repeated values, all
    unique checks in one aggregation.

    Most values are hash keys in hex, which are shuffled as bytes: half as many.
    """
    value, packed = F.col("value"), F.unhex("value")
    in_hex = F.coalesce(F.lower(F.hex(packed)) == value, F.lit(False))
    return _key_values(checks, built).groupBy(
        "table_name", "column_name", F.when(in_hex, packed).alias("packed"), F.when(~in_hex, value).alias("plain")) \
        .agg(F.count(F.lit(1)).alias("occurrences")).where(F.col("occurrences") > 1) \
        .select("table_name", "column_name", F.coalesce("plain", F.lower(F.hex("packed"))).alias("value"), "occurrences")


def _all_orphans(checks: list[Check], built: dict[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, value, rows) of foreign keys without a parent,
    all relationships checks in one anti join."""
    rel = [c for c in checks if c.rule == RELATIONSHIPS]
    child = None
    parent = None
    for c in rel:
        link = F.lit(f"{c.parent_table}.{c.parent_column}").alias("link")
        ch = built[c.table].select(F.lit(c.table).alias("table_name"),
                                   F.lit(c.column).alias("column_name"), link,
                                   F.col(c.column).cast("string").alias("value")) \
            .where(F.col("value").isNotNull())
        pa = built[c.parent_table].select(link, F.col(c.parent_column).cast("string").alias("value")) \
            .where(F.col("value").isNotNull()).distinct()
        child = ch if child is None else child.unionByName(ch)
        parent = pa if parent is None else parent.unionByName(pa)
    # Counted before the join, so that a frequent key is one row in it.
    counted = child.groupBy("table_name", "column_name", "link", "value") \
        .agg(F.count(F.lit(1)).alias("rows"))
    return counted.join(parent, ["link", "value"], "left_anti") \
        .select("table_name", "column_name", "value", "rows")


def evaluate(checks: list[Check], built: dict[str, DataFrame],
             measured: dict[str, dict] | None = None) -> DataFrame:
    """One row per check: table_name, column_name, rule, failures, passed.

    Not-null counts come from ``measured`` (null rows by table and column, as counted
    when the table was written), else from one aggregation per table; all uniqueness checks
    share one aggregation over a long (table, column, value) form, and all
    referential checks one anti join, so the whole report is a handful of
    shuffles however many checks there are.
    """
    spark = next(iter(built.values())).sparkSession
    parts = []
    by_table: dict[str, list[str]] = {}
    for c in checks:
        if c.rule == NOT_NULL:
            by_table.setdefault(c.table, []).append(c.column)
    for table, cols in by_table.items():
        seen = (measured or {}).get(table, {})
        if set(cols) <= set(seen):
            parts.append(spark.createDataFrame(
                [(table, c, NOT_NULL, seen[c]) for c in cols],
                "table_name string, column_name string, rule string, failures bigint"))
            continue
        parts.append(null_counts(built[table], cols).select(
            F.lit(table).alias("table_name"), "column_name", F.lit(NOT_NULL).alias("rule"),
            F.col("null_rows").alias("failures")))
    declared = spark.createDataFrame(
        [(c.table, c.column, c.rule) for c in checks if c.rule in (UNIQUE, RELATIONSHIPS)],
        "table_name string, column_name string, rule string")
    if any(c.rule == UNIQUE for c in checks):
        dup = _all_duplicates(checks, built).groupBy("table_name", "column_name") \
            .agg(F.count(F.lit(1)).alias("failures")).withColumn("rule", F.lit(UNIQUE))
    else:
        dup = None
    if any(c.rule == RELATIONSHIPS for c in checks):
        orph = _all_orphans(checks, built).groupBy("table_name", "column_name") \
            .agg(F.sum("rows").alias("failures")).withColumn("rule", F.lit(RELATIONSHIPS))
    else:
        orph = None
    found = [d for d in (dup, orph) if d is not None]
    if found:
        failures = found[0]
        for f in found[1:]:
            failures = failures.unionByName(f)
        parts.append(declared.join(failures, ["table_name", "column_name", "rule"], "left")
                     .select("table_name", "column_name", "rule",
                             F.coalesce(F.col("failures").cast("bigint"), F.lit(0).cast("bigint"))
                             .alias("failures")))
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return report.withColumn("passed", F.col("failures") == 0)


def unique_violations(checks: list[Check], built: dict[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, value, occurrences) over the unique checks."""
    return _all_duplicates(checks, built)


def not_null_report(checks: list[Check], built: dict[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, null_rows) for every not-null check."""
    rep = evaluate([c for c in checks if c.rule == NOT_NULL], built)
    return rep.select("table_name", "column_name", F.col("failures").alias("null_rows"))


def orphan_report(checks: list[Check], built: dict[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, value, rows) over the relationships checks."""
    return _all_orphans(checks, built)


def breaking_values(checks: list[Check], built: dict[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, rule, value, rows): what breaks each failed check.

    ``value`` is null for not-null checks; ``rows`` counts the rows holding it.
    """
    cols = ["table_name", "column_name", "rule", "value", "rows"]
    twice = _all_duplicates(checks, built).withColumnRenamed("occurrences", "rows") \
        .withColumn("rule", F.lit(UNIQUE))
    orphans = _all_orphans(checks, built).withColumn("rule", F.lit(RELATIONSHIPS))
    nulls = not_null_report(checks, built).where(F.col("null_rows") > 0) \
        .select("table_name", "column_name", F.lit(NOT_NULL).alias("rule"),
                F.lit(None).cast("string").alias("value"), F.col("null_rows").alias("rows"))
    return twice.select(*cols).unionByName(orphans.select(*cols)).unionByName(nulls)


def summary(checks: list[Check], broken: DataFrame) -> DataFrame:
    """The report of ``evaluate``, from all the ``breaking_values`` of ``checks``."""
    declared = broken.sparkSession.createDataFrame(
        [(c.table, c.column, c.rule) for c in checks], "table_name string, column_name string, rule string")
    # A repeated value is one failure; nulls and orphans count by row.
    failures = broken.groupBy("table_name", "column_name", "rule") \
        .agg(F.sum(F.when(F.col("rule") == UNIQUE, 1).otherwise(F.col("rows"))).alias("failures"))
    return declared.join(failures, ["table_name", "column_name", "rule"], "left") \
        .withColumn("failures", F.coalesce("failures", F.lit(0)).cast("bigint")) \
        .withColumn("passed", F.col("failures") == 0)


def breaking_changes(checks: list[Check], before: dict[str, DataFrame],
                     after: dict[str, DataFrame]) -> DataFrame:
    """What newly breaks the checks, no longer does, or still does, after tables changed.

    One row per breaking value with the rows that hold it before and after, and
    change: new, mended or kept. Foreign keys whose parent row was deleted are new.
    """
    key = ["table_name", "column_name", "rule", "value"]

    def side(built: dict[str, DataFrame], now: int) -> DataFrame:
        rows = F.col("rows").cast("bigint")
        return breaking_values(checks, built).select(
            *key, (rows * (1 - now)).alias("rows_before"), (rows * now).alias("rows_after"))
    return side(before, 0).unionByName(side(after, 1)).groupBy(*key).agg(
        F.sum("rows_before").alias("rows_before"), F.sum("rows_after").alias("rows_after")) \
        .withColumn("change", F.when(F.col("rows_before") == 0, "new")
                    .when(F.col("rows_after") == 0, "mended").otherwise("kept"))


class ContractError(RuntimeError):
    """Raised when a declared contract fails before publishing."""
