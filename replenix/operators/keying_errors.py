"""Sales quantities too large to be real, and demand without them.

A thousandfold keying error in one sales row outweighs months of real demand.
A row is suspect when its absolute quantity is at least `factor` times the
typical one of its SKU: the exact median over all distributors and dates,
NULL and 0 left out. Medians come from counts per SKU and quantity, so a SKU
that holds a large share of all rows arrives as one row per distinct quantity.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from replenix.functions import norm_key
from replenix.operators.demand import remap_distributors
from replenix.session import materialize

FACTOR = 100.0


def typical_quantities(counts: DataFrame) -> DataFrame:
    """Exact median quantity per SKU from rows of (sku, quantity, n).

    Each quantity counts n times, whatever its sign; the counts' running sum
    shows which quantities hold the middle positions, and the median is their
    mean. A SKU with nothing but NULL and 0 has no row.
    """
    by_size = (
        counts.where(F.col("sku").isNotNull() & (F.col("quantity") != 0))
        .groupBy("sku", F.abs("quantity").alias("size")).agg(F.sum("n").alias("n"))
    )
    sku = Window.partitionBy("sku")
    ranked = by_size.withColumns({
        "upto": F.sum("n").over(sku.orderBy("size").rowsBetween(Window.unboundedPreceding, Window.currentRow)),
        "total": F.sum("n").over(sku),
    })
    # With 2k or 2k + 1 values, the middle ones stand after half of the others.
    holds_middle = (F.col("upto") * 2 >= F.col("total")) & ((F.col("upto") - F.col("n")) * 2 <= F.col("total"))
    return ranked.where(holds_middle).groupBy("sku").agg(F.avg("size").alias("typical_qty"))


def quantity_counts(sales: DataFrame) -> DataFrame:
    return sales.groupBy(norm_key("product_id").alias("sku"), "quantity").agg(F.count(F.lit(1)).alias("n"))


def is_suspect(factor: float = FACTOR) -> Column:
    """Over rows with `quantity` and their SKU's `typical_qty`; never NULL."""
    return F.coalesce(F.abs("quantity") >= F.lit(factor) * F.col("typical_qty"), F.lit(False))


def with_typical_quantity(sales: DataFrame) -> DataFrame:
    """Sales rows with their SKU's `typical_qty`, NULL where it has none.

    The medians are one row per SKU. Adaptive execution broadcasts them when
    they are measured small, and splits the rows of a hot SKU otherwise.
    """
    typical = typical_quantities(quantity_counts(sales)).withColumnRenamed("sku", "_sku")
    return sales.join(typical, norm_key("product_id") == F.col("_sku"), "left").drop("_sku")


def write_by_quality(sales: DataFrame, folder: str, factor: float = FACTOR) -> tuple[DataFrame, DataFrame]:
    """Write clean rows to `folder`/quality=clean and suspect ones to
    `folder`/quality=suspect in one pass; return both as written. `folder`
    must be new."""
    quality = F.when(is_suspect(factor), F.lit("suspect")).otherwise(F.lit("clean"))
    rows = with_typical_quantity(sales).withColumn("quality", quality)
    rows.write.partitionBy("quality").parquet(folder)
    written = sales.sparkSession.read.schema(rows.schema).parquet(folder)
    return (written.where(F.col("quality") == "clean").select(sales.columns),
            written.where(F.col("quality") == "suspect").drop("quality"))


def clean_period_counts(sales: DataFrame, successors: tuple[tuple[str, str], ...], period: Column,
                        factor: float = FACTOR) -> DataFrame:
    """Rows of (distributor_name, sku, period, quantity, n) that stand for all
    clean sales rows with a quantity and a period.

    `period` is an expression over calendar_date, NULL for dates that don't
    matter. The medians need every date, the result only some: sales are read
    once and counted by all these columns, where rows without a period share
    one distributor, and both parts start from the written counts.
    """
    rows = (
        remap_distributors(sales, successors)
        .where(F.col("quantity").isNotNull()).withColumn("period", period)
        .withColumn("distributor_name", F.when(F.col("period").isNotNull(), F.col("distributor_name")))
    )
    counts = materialize(rows.groupBy("distributor_name", "sku", "period", "quantity")
                         .agg(F.count(F.lit(1)).alias("n")), "quantity_counts")
    return (
        counts.where(F.col("period").isNotNull())
        .join(typical_quantities(counts), "sku", "left")
        .where(~is_suspect(factor))
        .drop("typical_qty")
    )
