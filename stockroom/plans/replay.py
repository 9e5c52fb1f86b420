"""A year replayed as if the reorder rule had placed every order.

At the end of each day the rule orders what stock and open orders lack to the reorder
point R.  With S units sold so far and B at the start, stock and orders together are
``B + ordered - S``, so the units ordered up to a day are the greatest ``R + S - B`` seen
until then, and never less than 0.  That is a running maximum: the replay needs no
state beyond a window per SKU, and only days with a change have a row.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockroom.config import DEFAULTS, Settings
from stockroom.plans.position import usable_lead_days
from stockroom.plans.timeline import demand_events, spells


def exact_reorder_point(units: Column, sum_sq: Column, lead_days: Column, settings: Settings = DEFAULTS) -> Column:
    """Demand over the lead time plus safety stock, each rounded up without floating-point error.

    Safety stock is the smallest whole s with ``s^2 >= z^2 * variance * lead_days``; a
    floating-point estimate is put right by comparing whole numbers.
    """
    days, z = settings.demand_days, Fraction(str(settings.service_z))
    cycle = F.ceil((units * lead_days).cast("decimal(20,0)") / days).cast("bigint")
    scale = F.lit(z.denominator ** 2 * days * (days - 1)).cast("decimal(20,0)")
    wanted = F.lit(z.numerator ** 2).cast("decimal(12,0)") * ((days * sum_sq - units * units) * lead_days).cast("decimal(20,0)")
    guess = F.ceil(F.sqrt(wanted.cast("double") / scale.cast("double"))).cast("bigint")

    def enough(s: Column) -> Column:
        return (s * s).cast("decimal(18,0)") * scale >= wanted

    safety = F.when((guess > 0) & enough(guess - 1), guess - 1).when(enough(guess), guess).otherwise(guess + 1)
    return cycle + safety


def reorder_replay(skus: DataFrame, segments: DataFrame, purchases: DataFrame, sales: DataFrame, bridge_brand: DataFrame,
                   lead_time: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Per opening SKU: days without stock in the books and in the replay, days avoided, units ordered.

    Receipts dated within the period give way to the replay's own orders, which arrive
    after the brand's lead time, on the next day at the earliest.
    """
    start, end = F.lit(settings.period_start), F.lit(settings.period_end)
    lead = usable_lead_days(settings)
    known = (skus.join(bridge_brand, "sku_id", "left").join(lead_time.select("brand_id", "avg_lead_days"), "brand_id", "left")
             .select("sku_id", "store_id", "start_date", "opening_qty", lead.alias("lead_days")))
    lines = sales.select("sku_id", F.col("sales_date").alias("date"), F.col("quantity").alias("sold")).unionByName(
        purchases.where(F.col("receiving_date") < start)
        .select("sku_id", F.col("receiving_date").alias("date"), F.col("quantity").alias("received")), allowMissingColumns=True)
    daily = lines.groupBy("sku_id", "date").agg(F.sum("sold").alias("sold"), F.sum("received").alias("received"))
    counted = (daily.join(known.select("sku_id", "start_date"), "sku_id").where(F.col("date") >= F.col("start_date"))
               .select("sku_id", F.greatest("date", start).alias("day"), "sold", "received"))
    # The first row of a SKU opens the period; the second splits it where the rule sets in.
    fixed = F.struct("store_id", "start_date", "lead_days")
    seeds = known.select("sku_id", start.alias("day"), F.col("opening_qty").alias("received"), fixed.alias("known"))
    begins = known.where(F.col("start_date") > start).select("sku_id", F.col("start_date").alias("day"))
    events = seeds
    for more in (begins, counted, demand_events(sales, settings.period_start, settings.period_end, settings)):
        events = events.unionByName(more, allowMissingColumns=True)
    rows = spells(events, settings.period_end, ["sold", "received", "units", "sum_sq"], ["known"]).where(
        F.col("known").isNotNull()).select("*", "known.*")

    target = exact_reorder_point(F.col("units"), F.col("sum_sq"), F.col("lead_days"), settings) + F.col("sold") - F.col("received")
    ordered = Window.partitionBy("sku_id").orderBy("valid_from")
    so_far = F.greatest(F.lit(0), F.max(F.when(F.col("valid_from") >= F.col("start_date"), target)).over(ordered))
    rows = rows.withColumn("ordered", F.coalesce(so_far, F.lit(0)))
    new = F.col("ordered") - F.coalesce(F.lag("ordered").over(ordered), F.lit(0))
    own = F.col("received") - F.col("sold")
    moved = own - F.coalesce(F.lag(own).over(ordered), F.lit(0))
    rows = rows.select("sku_id", "store_id", "lead_days", F.col("valid_from").alias("day"), new.alias("new"), moved.alias("moved"))

    books = segments.select("sku_id", F.col("seg_start").alias("day"), F.col("balance").alias("book"))
    steps = F.explode(F.array(
        F.struct("day", F.col("moved").alias("replayed"), F.col("new").alias("ordered"), "store_id"),
        F.struct(F.date_add("day", F.greatest(F.lit(1), F.col("lead_days"))).alias("day"), F.col("new").alias("replayed"),
                 F.lit(0).cast("bigint").alias("ordered"), "store_id")))
    replay = rows.select("sku_id", steps.alias("step")).select("sku_id", "step.*")
    both = spells(replay.unionByName(books, allowMissingColumns=True), settings.period_end,
                  ["replayed", "ordered"], ["book", "store_id"])
    days, out, replay_out = F.datediff("valid_to", "valid_from") + 1, F.col("book") <= 0, F.col("replayed") <= 0
    return both.groupBy("sku_id").agg(
        F.max("store_id").alias("store_id"),
        *[F.coalesce(F.sum(F.when(when, days)), F.lit(0)).alias(name) for name, when in (
            ("stockout_days", out), ("replay_stockout_days", replay_out), ("avoided_days", out & ~replay_out))],
        F.max("ordered").alias("ordered_units"))
