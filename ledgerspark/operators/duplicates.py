"""Invoices that were probably entered twice.

Comparing all invoices of a party would grow with its square. Two numbers that differ by one typing
slip become equal once the right character is left out of each, so every invoice is looked up under
its number and under the number without each of its characters, together with the size of its amount.
Only invoices that meet there are compared. Most meet none, so a first look carries nothing but a hash of
what an invoice is looked up under, and whole invoices are then looked up only where it found company.
"""

from __future__ import annotations

import math
import unicodedata
from decimal import Decimal

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

PARTY = ["side", "party_type", "party_id", "currency_id"]

# Steps of amounts that are looked through together. Fewer spread invoices of one number over more tasks.
BLOCK = 8


@F.pandas_udf(StringType())
def plain_number(numbers: pd.Series) -> pd.Series:
    """Numbers in Unicode form NFKC, without white space and in upper case."""
    return numbers.map(lambda n: "".join(unicodedata.normalize("NFKC", n).split()).upper(), na_action="ignore")


def sign() -> Column:
    """The sign of the amount; never null, so that joining by it filters nothing."""
    return F.when(F.col("amount") < 0, -1).when(F.col("amount") > 0, 1).otherwise(0)


def left_out() -> Column:
    """The number without each of its characters: ``at`` is the place of the one left out, 0 for none, ``gone`` that one."""
    places = F.sequence(F.lit(0), F.char_length("number"))
    return F.transform(places, lambda i: F.struct(
        i.alias("at"), F.when(i > 0, F.substring(F.col("number"), i, F.lit(1))).otherwise("").alias("gone"),
        F.when(i > 0, F.concat(F.substring(F.col("number"), F.lit(1), i - 1),
                               F.substring(F.col("number"), i + 1, F.char_length("number"))))
        .otherwise(F.col("number")).alias("rest")))


def in_company(invoices: DataFrame, steps: Column) -> DataFrame:
    """The ``bill_id`` of every invoice that may have a similar one.

    Amounts are close only if they have one sign and are at most one of ``steps`` apart. A block of steps
    also takes the invoices of the step before it, so close amounts always share a block.
    """
    blocks = F.array_distinct(F.array(F.floor(F.col("steps") / BLOCK), F.floor((F.col("steps") + 1) / BLOCK)))
    looked_up = (invoices.withColumn("steps", steps).withColumn("block", F.explode(blocks))
                 .withColumn("rest", F.explode(F.array_distinct(left_out()["rest"])))
                 .select(F.xxhash64(*PARTY, sign(), "block", "rest").alias("key"), "steps", "bill_id"))
    by_amount = Window.partitionBy("key").orderBy("steps")
    return (looked_up.select("bill_id", (F.col("steps") - F.lag("steps").over(by_amount)).alias("below"),
                             (F.lead("steps").over(by_amount) - F.col("steps")).alias("above"))
            .where("below <= 1 or above <= 1").select("bill_id").distinct())


def duplicate_invoices(bills: DataFrame, amount_gap: Decimal = Decimal("0.05")) -> DataFrame:
    """Pairs of live invoices of one party and currency with similar numbers and close amounts.

    Numbers are similar if equal, or if inserting, deleting or replacing one character or swapping two
    neighbours makes them so. Amounts may differ by ``amount_gap`` (below 1) times the larger one.
    """
    gap = Decimal(str(amount_gap))
    if not 0 <= gap < 1:
        raise ValueError("amount_gap is at least 0 and less than 1")
    # Both looks share one shuffle by bill, which needs what their joins ask for as filters here.
    known = " and ".join(f"{c} is not null" for c in [*PARTY, "bill_id", "amount"])
    invoices = (bills.where(f"kind = 'invoice' and cancel_status = 'A' and {known}")
                .select(*PARTY, "bill_id", "bill_no", "amount", "bill_date").repartition("bill_id").distinct())
    # Close amounts have one sign, and logarithms at most a step apart: then they share one of two steps.
    step = -math.log1p(-float(gap)) + 1e-9
    steps = F.when(F.col("amount") == 0, 0.0).otherwise(F.log(F.abs("amount").cast("double")) / step)
    size = F.floor(steps)
    # Both joins are merges: one row gives many here, which Spark's estimate of what is small to broadcast leaves out.
    found = in_company(invoices.withColumn("number", plain_number("bill_no")), steps).hint("merge")
    invoices = invoices.join(found, "bill_id").withColumn("number", plain_number("bill_no"))
    looked_up = (invoices.select("*", F.explode(F.array(size, size + 1)).alias("size"), sign().alias("sign"))
                 .select("*", F.explode(left_out()).alias("v")).drop("number").select("*", "v.*").drop("v"))
    key = [*PARTY, "size", "sign", "rest"]
    a = looked_up.select(*key, *[F.col(c).alias(f"a_{c}") for c in ("bill_id", "bill_no", "amount", "bill_date", "at", "gone")])
    b = looked_up.select(*key, *[F.col(c).alias(f"b_{c}") for c in ("bill_id", "bill_no", "amount", "bill_date", "at", "gone")])
    apart = F.abs(F.col("a_at") - F.col("b_at"))
    similar = ((F.col("a_at") == 0) | (F.col("b_at") == 0) | (apart == 0)  # the same, longer by one, one replaced
               | ((apart == 1) & (F.col("a_gone") == F.col("b_gone"))))  # neighbours swapped
    close = (F.abs(F.col("a_amount") - F.col("b_amount"))
             <= F.greatest(F.abs("a_amount"), F.abs("b_amount")) * F.lit(gap))
    return (a.join(b.hint("merge"), key).where((F.col("a_bill_id") < F.col("b_bill_id")) & similar & close)
            .select("side", F.col("a_bill_id").alias("bill_id"), F.col("b_bill_id").alias("other_bill_id"),
                    "party_type", "party_id", "currency_id", F.col("a_bill_no").alias("bill_no"),
                    F.col("b_bill_no").alias("other_bill_no"), F.col("a_amount").alias("amount"),
                    F.col("b_amount").alias("other_amount"), F.abs(F.datediff("a_bill_date", "b_bill_date")).alias("days_apart"))
            .distinct())
