"""What past payments say about open debts: when they will be paid, and how much never will."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.functions.dates import age_in_days, cut_literal
from ledgerspark.functions.money import money, zero_if_null
from ledgerspark.operators.aging import age_items
from ledgerspark.operators.filters import dated_by, live_bills, outstanding
from ledgerspark.operators.open_items import open_items
from ledgerspark.operators.sizing import broadcast_if_small


def collection_forecast(ledger, as_of: dt.date, horizons=(30, 60, 90)) -> DataFrame:
    """How likely each unpaid customer instalment is to be unpaid still in so many days.

    The share of instalments paid at an age is taken of those that got as old, so that unpaid ones
    count for as long as they have been watched. An instalment stays open with the product of the
    shares not paid at the ages ahead of it (a product-limit estimate), per settling organisation.
    """
    cut = cut_literal(as_of)
    key = ["bill_id", "line_id"]
    once = (ledger.settlements.where((F.col("side") == "AR") & (F.col("kind") == "invoice") & F.col("amount").isNotNull()
                                     & (F.col("report_date") < cut) & (F.col("source_date") < cut))
            .groupBy(*key, "log_side", "match_id").agg(F.first("amount").alias("amount"), F.first("report_date").alias("on")))
    matched = once.groupBy(*key).agg(money(F.sum("amount")).alias("matched"), F.max("on").alias("paid_on"))
    bills = (dated_by(live_bills(ledger.bills), as_of).where("side = 'AR' and kind = 'invoice'")
             .select("bill_id", "bill_date", "settle_org_id", "currency_id").distinct())
    lines = (ledger.instalments.where("side = 'AR' and amount > 0").select(*key, "amount")
             .join(bills, "bill_id").join(matched, key, "left")
             .withColumn("balance", money(F.col("amount") - zero_if_null("matched")))
             .withColumn("paid", F.col("balance") <= 0)
             .withColumn("age_days", F.when(F.col("paid"), F.greatest(F.lit(0), F.datediff("paid_on", "bill_date")))
                         .otherwise(age_in_days("bill_date", as_of))))
    ages = lines.groupBy("settle_org_id", "age_days").agg(F.count_if("paid").alias("paid"), F.count("*").alias("rows"))
    # One row per organisation and age, so an organisation's ages always fit one task.
    by_org = Window.partitionBy("settle_org_id")
    reached = F.sum("rows").over(by_org.orderBy(F.col("age_days").desc()))
    ages = ages.withColumn("stays", 1 - F.col("paid") / reached)
    ahead = lambda days: by_org.orderBy("age_days").rangeBetween(1, days)
    chances = ages.select("settle_org_id", "age_days", *[
        F.coalesce(F.product("stays").over(ahead(h)), F.lit(1.0)).alias(f"open_{h}") for h in horizons])
    return (lines.where(~F.col("paid")).join(broadcast_if_small(chances), ["settle_org_id", "age_days"])
            .select(*key, "settle_org_id", "currency_id", "balance", "age_days", *[f"open_{h}" for h in horizons]))


def bad_debt_provision(ledger, as_of: dt.date) -> DataFrame:
    """Per customer and base currency, what of its open debts is likely never to be paid.

    Debts of one age band and base currency lose the share that such debts of a year before still
    stand at today. Bands without any debts then have no rate, and their debts are shown apart.
    """
    year_before = as_of.replace(year=as_of.year - 1, day=28 if (as_of.month, as_of.day) == (2, 29) else as_of.day)
    key, band = ["kind", "bill_id", "line_id"], ["base_currency_id", "band"]

    def items(day: dt.date) -> DataFrame:
        return age_items(outstanding(open_items(ledger, "AR", day, kinds=("invoice", "other"))), day).select(
            *key, "party_type", "party_id", *band, "balance", "balance_base")

    owed = (F.col("balance") > 0) & (F.col("balance_base") > 0)
    now = items(as_of)
    # Both dates' items are summed by item, which needs no join and no null-safe keys.
    nothing = F.lit(None).cast("decimal(23,10)")
    both = (items(year_before).where(owed).select(*key, F.struct(*band).alias("was"), F.col("balance_base").alias("then"),
                                                  nothing.alias("now"))
            .unionByName(now.select(*key, F.lit(None).alias("was"), nothing.alias("then"), F.col("balance_base").alias("now"))))
    rates = (both.groupBy(*key).agg(F.max("was").alias("was"), F.max("then").alias("then"), F.max("now").alias("now"))
             .where("was is not null").groupBy("was")
             .agg((zero_if_null(money(F.sum("now"))).cast("double") / F.sum("then").cast("double")).alias("rate")))
    classes = (now.where(owed).groupBy("party_type", "party_id", *band)
               .agg(money(F.sum("balance_base")).alias("owed")).withColumn("was", F.struct(*band)))
    rated = classes.join(broadcast_if_small(rates), "was", "left")
    return rated.groupBy("party_type", "party_id", "base_currency_id").agg(
        money(F.sum("owed")).alias("balance_base"),
        F.coalesce(F.sum(F.col("owed").cast("double") * F.col("rate")), F.lit(0.0)).alias("provision"),
        zero_if_null(money(F.sum(F.when(F.col("rate").isNull(), F.col("owed"))))).alias("unrated_base"))
