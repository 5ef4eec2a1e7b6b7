"""Realised gains: every sale matched with the purchases it uses up, oldest first."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F


def realised_gains(trades: DataFrame) -> DataFrame:
    """One row per sale and purchase it draws on, with the units drawn, proceeds, cost and gain in account currency.

    An account's trades in an asset are numbered by date, time, quantity (buys first), price, value and fee; equal ones
    count apart and a null fee is 0. Units sold while none are open form a row with purchase_no 0 and no cost or gain.

    The covered units of a series are numbered in the order of buying, which is also the order of selling. So purchases
    and sales both cut one line of units, and each stretch between two cuts belongs to one of either.
    """
    series = Window.partitionBy("account_id", "asset_id")
    in_order = series.orderBy("date", "time", F.desc("quantity"), "price", "value", "paid")
    quantity = F.col("quantity").cast("long")
    numbered = (trades.select("account_id", "asset_id", "date", "time", "quantity", "price", "value", F.coalesce("fee", F.lit(0)).alias("paid"))
                .withColumn("no", F.row_number().over(in_order).cast("long")))
    by_number = series.orderBy("no")
    so_far = by_number.rowsBetween(Window.unboundedPreceding, 0)
    # Units are open above the lowest level that the running sum has had, as sales beyond it found none.
    held = (numbered.withColumn("total", F.sum(quantity).over(so_far))
            .withColumn("open", F.col("total") - F.least(F.min("total").over(so_far), F.lit(0)))
            .withColumn("covered", F.when(quantity < 0, F.lag("open", 1, 0).over(by_number) - F.col("open")).otherwise(0)))
    amount = (F.when(quantity > 0, F.col("paid") - F.col("value")).otherwise(F.col("value") - F.col("paid"))).cast("double")
    trade = F.struct("no", "date", F.abs(quantity).alias("size"), amount.alias("amount"))
    cut = F.when(quantity > 0, F.sum(F.greatest(quantity, F.lit(0))).over(so_far)).otherwise(F.sum("covered").over(so_far))
    cuts = held.select("account_id", "asset_id", "no", "quantity", "covered", cut.alias("cut"), trade.alias("trade"))

    backwards = series.orderBy(F.desc("cut"), F.desc("no"))
    later = backwards.rowsBetween(Window.unboundedPreceding, 0)
    drawn = (cuts.where("quantity > 0 OR covered > 0")
             .select("account_id", "asset_id", (F.col("cut") - F.lead("cut", 1, 0).over(backwards)).alias("units"),
                     F.last(F.when(F.col("quantity") < 0, F.col("trade")), ignorenulls=True).over(later).alias("sale"),
                     F.last(F.when(F.col("quantity") > 0, F.col("trade")), ignorenulls=True).over(later).alias("purchase"))
             .where("units > 0 AND sale IS NOT NULL"))
    uncovered = (cuts.where("quantity < 0 AND covered < -quantity")
                 .select("account_id", "asset_id", (-F.col("quantity").cast("long") - F.col("covered")).alias("units"), F.col("trade").alias("sale")))
    part = lambda side: F.col(f"{side}.amount") * F.col("units") / F.col(f"{side}.size")
    return drawn.unionByName(uncovered, allowMissingColumns=True).select(
        "account_id", "asset_id", F.col("sale.no").alias("sale_no"), F.coalesce("purchase.no", F.lit(0).cast("long")).alias("purchase_no"),
        F.col("sale.date").alias("sale_date"), F.col("purchase.date").alias("purchase_date"), "units",
        part("sale").alias("proceeds"), part("purchase").alias("cost"), F.round(part("sale") - part("purchase"), 9).alias("gain"))
