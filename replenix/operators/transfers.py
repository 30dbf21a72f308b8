"""Moving spare stock to short branches of the same company."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from replenix.functions import ceil6, norm_key


def spare_and_needed(frame: DataFrame) -> DataFrame:
    """Whole units that each row can spare or needs against its cover target,
    as `units` with `spare` true or false; rows with neither are left out.

    The target is cover weeks times weekly demand. A branch gives only what it
    has on hand: orders still under way can't be sent on.
    """
    target = F.col("woi_standard") * F.col("avg_weekly_st_lm_qty")
    over = F.round(F.least(F.col("total_stock") - target, F.col("current_stock_qty")), 6)
    short = target - F.col("total_stock")
    units = F.when(short > 0, ceil6(short)).otherwise(F.floor(over).cast("double"))
    return (
        frame.where(target.isNotNull() & F.col("distributor_company").isNotNull())
        .withColumns({"company": norm_key("distributor_company"), "spare": ~(short > 0), "units": units})
        .where(F.col("units") > 0)
    )


def match_transfers(rows: DataFrame) -> DataFrame:
    """Give the nth spare unit of a company's SKU to its nth needed unit.

    Senders stand in line by spare units, receivers by needed units, largest
    first. Running totals turn each branch into a stretch of units, and the
    stretches' ends cut the line into pieces that have one sender and one
    receiver each. Sorting all ends finds the pieces in one pass: read from
    the far end, the last sender and the last receiver seen are a piece's
    pair. No unit gets a row, and no branch is compared with all others.
    """
    group = ["company", "sku"]
    line = (Window.partitionBy(*group, "spare").orderBy(F.col("units").desc(), "distributor_code")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    back = Window.partitionBy(*group).orderBy(F.col("end").desc())
    who = F.struct("distributor_code", "price_for_distri")
    return (
        rows.repartition(*group)  # serves both windows
        .withColumn("end", F.sum("units").over(line))
        .withColumns({
            "sender": F.last(F.when(F.col("spare"), who), ignorenulls=True).over(back),
            "receiver": F.last(F.when(~F.col("spare"), who), ignorenulls=True).over(back),
            "start": F.coalesce(F.lead("end").over(back), F.lit(0.0)),
        })
        .withColumn("transfer_qty", F.col("end") - F.col("start"))
        .where(F.col("sender").isNotNull() & F.col("receiver").isNotNull() & (F.col("transfer_qty") > 0))
        .select("sku", F.col("sender.distributor_code").alias("from_distributor_code"),
                F.col("receiver.distributor_code").alias("to_distributor_code"), "transfer_qty",
                (F.col("transfer_qty") * F.col("sender.price_for_distri")).alias("transfer_val"))
    )
