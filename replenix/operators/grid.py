"""Master data: the distributor x product planning grid and supply status."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from replenix.functions import norm_key, parse_decimal


def small_dim(df: DataFrame) -> DataFrame:
    """Broadcast hint for a master table of fixed size (products, SKU policy,
    launch quota: a few hundred rows that do not grow with the facts)."""
    return F.broadcast(df)


def distributor_product_grid(distributors: DataFrame, products: DataFrame,
                             brand_codes: tuple[tuple[str, str], ...]) -> DataFrame:
    """Pair each active branch with every product of the brands it carries.

    A branch carries a brand when the brand's code occurs anywhere in its
    upper-cased brand text. Rather than a cross join filtered by substring
    tests, each branch is exploded into the (few) brands whose code it
    contains and then equi-joined with the products of that brand.

    Identical output rows collapse: both sides are made distinct on their
    projected columns first, which makes the join output distinct without a
    shuffle of the (much larger) grid.
    """
    codes = F.array(*[F.struct(F.lit(b).alias("brand_name"), F.lit(c).alias("code"))
                      for b, c in brand_codes])
    branches = (
        distributors.where(F.col("status") == "Active")
        .select("region", "distributor_company", "distributor_code", "distributor",
                F.col("brand").alias("distributor_brand"),
                F.coalesce(parse_decimal("lead_time_week"), F.lit(0.0)).alias("lead_time_week"))
        .distinct()
        .withColumn("_carried", F.filter(codes, lambda x: F.instr(F.upper(F.col("distributor_brand")), x["code"]) > 0))
        .select("*", F.explode("_carried").alias("_b"))
        .select("region", "distributor_company", "distributor_code", "distributor",
                "distributor_brand", "lead_time_week", F.col("_b.brand_name").alias("_brand_key"))
    )
    prods = (
        products.select("brand", "sku", "product_name", "price_for_distri", "price_for_store",
                        "category", "assortment", "moq", "inner_pcs")
        .distinct()
        .withColumn("_brand_key", norm_key("brand"))
    )
    return (
        branches.join(small_dim(prods), "_brand_key")
        .select("region", "distributor_company", "distributor_code", "distributor",
                "distributor_brand", "lead_time_week", "brand", "sku", "product_name",
                "price_for_distri", "price_for_store", "category", "assortment", "moq", "inner_pcs")
    )


def flag_blocked_supply(products: DataFrame, sku_policy: DataFrame,
                        blocked: tuple[str, ...], missing_status: str | None) -> DataFrame:
    """Supply status per product and whether it blocks ordering.

    A product without a policy row, or with a NULL status, gets
    `missing_status`; only the listed statuses (any case or padding) block.
    """
    pol = sku_policy.select(norm_key("sku").alias("_sk"), "supply_control_status_gt",
                            "lifecycle_status", "rank", "woi_standard")
    status = F.coalesce(F.col("supply_control_status_gt"), F.lit(missing_status)) \
        if missing_status is not None else F.col("supply_control_status_gt")
    return (
        products.select("sku", norm_key("sku").alias("_sk"))
        .join(small_dim(pol), "_sk", "left")
        .select("sku", status.alias("supply_control_status_gt"),
                F.coalesce(norm_key(status).isin(*blocked), F.lit(False)).alias("blocked"))
    )


def with_keys(df: DataFrame, distributor: str = "distributor", sku: str = "sku") -> DataFrame:
    """Add normalised distributor and SKU join keys `_dk` and `_sk`."""
    return df.withColumns({"_dk": norm_key(distributor), "_sk": norm_key(sku)})


def sku_policy_for_grid(grid: DataFrame, sku_policy: DataFrame, blocked: tuple[str, ...],
                        missing_status: str | None) -> DataFrame:
    """Attach supply status, blocked flag, national rank and the SKU's
    standard cover plus the branch's lead time (NULL without a standard)."""
    pol = sku_policy.select(norm_key("sku").alias("_sk"), "lifecycle_status",
                            F.col("supply_control_status_gt").alias("_status"), "rank",
                            F.col("woi_standard").alias("_std"))
    status = F.coalesce(F.col("_status"), F.lit(missing_status)) if missing_status is not None else F.col("_status")
    return (
        grid.join(small_dim(pol), "_sk", "left")
        .withColumns({
            "supply_control_status_gt": status,
            "blocked": F.coalesce(norm_key(status).isin(*blocked), F.lit(False)),
            "sku_woi_standard": F.col("_std") + F.col("lead_time_week"),
        })
        .drop("_status", "_std")
    )
