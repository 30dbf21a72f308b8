"""Data-quality audits of the inputs and of the planning frame.

Each audit is a grouped aggregate (or an anti join) and returns only the
offending keys, so its result stays small whatever the input size.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from replenix.functions import norm_key, parse_ymd, unreadable_date

# Rows that one task compares with each other, and into how many parts a
# table is dealt at most.
PART_ROWS = 250_000
MOST_PARTS = 200


def key_spelling_variants(sources: list[tuple[str, DataFrame, str]]) -> DataFrame:
    """Per source column, normalised keys that arrive in several raw spellings.

    `sources` lists (source name, table, column). All sources are stacked and
    aggregated in one pass.
    """
    parts = [df.where(F.col(c).isNotNull()).select(F.lit(name).alias("source"), F.col(c).alias("raw"))
             for name, df, c in sources]
    stacked = reduce(DataFrame.unionByName, parts)
    return (
        stacked.groupBy("source", norm_key("raw").alias("key_norm"))
        .agg(F.count_distinct("raw").alias("spellings"), F.count(F.lit(1)).alias("rows"))
        .where(F.col("spellings") >= 2)
    )


def _month(c: str) -> F.Column:
    return F.date_format(F.col(c), "yyyy-MM")


def _key_text(parts: list) -> F.Column:
    return F.concat_ws("|", *[F.coalesce(p, F.lit("")) for p in parts])


def audit_duplicate_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Master and plan keys that occur in at least two rows of their table."""
    keyed = {
        "distributors": [norm_key("distributor")],
        "products": [norm_key("sku")],
        "sku_policy": [norm_key("sku")],
        "targets": [norm_key("distributor"), norm_key("type_subject"), _month("calendar_date")],
        "launch_quota": [norm_key("region"), norm_key("sku"), _month("calendar_date")],
    }
    parts = [tables[t].select(F.lit(t).alias("table_name"), _key_text(k).alias("key_text"))
             for t, k in keyed.items()]
    return (
        reduce(DataFrame.unionByName, parts)
        .groupBy("table_name", "key_text").agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") >= 2)
    )


def audit_join_fanout(grid: DataFrame, stock: DataFrame) -> DataFrame:
    """Grid rows matched by several raw (distributor, prod_id) stock groups
    once case and padding are ignored."""
    groups = (
        stock.select("distributor", "prod_id").distinct()
        .groupBy(norm_key("distributor").alias("_dk"), norm_key("prod_id").alias("_sk"))
        .agg(F.count(F.lit(1)).alias("matches"))
        .where(F.col("matches") >= 2)
    )
    return (
        grid.select("distributor_code", "sku", norm_key("distributor").alias("_dk"), norm_key("sku").alias("_sk"))
        .join(groups, ["_dk", "_sk"])
        .select("distributor_code", "sku", "matches")
    )


def audit_orphan_stock(position: DataFrame, grid: DataFrame, exclude_prefix: str) -> DataFrame:
    """Non-zero in-transit stock for pairs with no planning row."""
    keys = grid.select(norm_key("distributor").alias("distributor"), norm_key("sku").alias("sku"))
    return (
        position.where((F.col("in_transit_stock_qty") != 0) & ~F.col("sku").startswith(exclude_prefix))
        .join(keys, ["distributor", "sku"], "left_anti")
        .select("distributor", "sku", "in_transit_stock_qty")
    )


def audit_control_total(measures: list[tuple[str, DataFrame, str]]) -> DataFrame:
    """Grand total and row count per (measure name, scoped table, column)."""
    parts = [df.agg(F.lit(name).alias("measure"),
                    F.coalesce(F.sum(c), F.lit(0.0)).alias("total"),
                    F.count(F.lit(1)).alias("rows"))
             for name, df, c in measures]
    return reduce(DataFrame.unionByName, parts)


def dealt_by_value(df: DataFrame) -> DataFrame:
    """The same rows with equal ones together, in parts that hold about as many rows whatever the table's size.

    A part's number of rows, not its compressed size, tells the memory that
    counting its distinct rows takes. Up to MOST_PARTS, dealing itself takes
    no memory for the rows of a task; above, parts grow with the table. There
    are two at least, as single parts of several tables can meet in one task.
    """
    return df.repartition(min(df.count() // PART_ROWS + 2, MOST_PARTS), *df.columns)


def repeated_fact_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, distinct rows and exact repeats per table (NULL equals NULL)."""
    parts = []
    for name, df in tables.items():
        # One aggregation per table: group on every column, then count groups
        # and sum counts.
        per_row = dealt_by_value(df).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(per_row.agg(F.lit(name).alias("table_name"),
                                 F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
                                 F.count(F.lit(1)).alias("distinct_rows"))
                     .withColumn("repeated", F.col("rows") - F.col("distinct_rows")))
    return reduce(DataFrame.unionByName, parts)


def stock_snapshot_quality(stock: DataFrame) -> DataFrame:
    """Defects of each distributor's stock report."""
    current = norm_key("tagging") == "CURRENT STOCK"
    return (
        stock.groupBy(norm_key("distributor").alias("distributor"))
        .agg(F.count(F.lit(1)).alias("rows"),
             F.count_distinct(F.when(current, parse_ymd("date"))).alias("snapshot_dates"),
             F.count(F.when(unreadable_date("date"), True)).alias("unreadable_dates"),
             F.count(F.when(F.col("date").isNull(), True)).alias("null_dates"),
             F.count(F.when(F.col("stock") < 0, True)).alias("negative_stock"),
             F.count(F.when(F.col("stock").isNull(), True)).alias("null_stock"),
             F.count_distinct("distributor").alias("spellings"))
    )
