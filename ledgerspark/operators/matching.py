"""Which debts add up to exactly a receipt's amount.

Three numbers that add up to a fourth can only be found by trying pairs. To keep that in bounds, the
distinct balances of a group (one party, currency and organisation) are sorted into blocks and its
receipts into lots. A task takes a lot and as many blocks as there are debts in a solution, at most
three, and tries them in memory. Blocks whose balances cannot add up to the lot's amounts never meet,
and a group of any size is spread over tasks. The largest debts of a solution are tried first: most
debts are small, so few can be the largest part of an amount.
"""

from __future__ import annotations

from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.money import MONEY_TYPE, money
from ledgerspark.operators.aging import number_rows
from ledgerspark.session import shared_dir

GROUP = ["party_type", "party_id", "currency_id", "settle_org_id"]
BLOCK, LOT = 65536, 4096  # balances in a block, receipts in a lot
SPAN = 10 ** 8  # of money that a block's balances lie in: three of them, in units of 10**-10, fit 64 bits
UNITS = 10 ** 10
PAIRS = 1 << 20  # tried at a time


def _ways(times: np.ndarray, chosen: int) -> np.ndarray:
    """How many ways there are to choose 1, 2 or 3 of so many equal debts."""
    return [times, times * (times - 1) // 2, times * (times - 1) * (times - 2) // 6][chosen - 1]


def _fitting(total: int, values: list[np.ndarray], same: list[bool]):
    """Places in the blocks of balances, one from each, that add up to ``total``, some at a time.

    Given the last block's balance, those of the block before it are tried that leave something the
    first block may hold.
    """
    first = values[0]
    if len(values) == 1:
        place = np.searchsorted(first, total)
        yield [np.array([place] if place < len(first) and first[place] == total else [], np.int64)]
        return
    middle, rest = values[1], total - (values[2] if len(values) == 3 else np.zeros(1, np.int64))
    low, high = rest - first[-1], rest - first[0]
    if same[0]:
        low = np.maximum(low, rest - rest // 2)
    if same[1:] == [True]:
        high = np.minimum(high, values[2])
    start = np.searchsorted(middle, low)
    tries = np.maximum(np.searchsorted(middle, high, side="right") - start, 0)
    upto = np.cumsum(tries)
    a = 0
    while a < len(rest) and upto[-1] > (before := upto[a] - tries[a]):
        b = max(a + 1, int(np.searchsorted(upto, before + PAIRS, side="right")))
        i = np.repeat(np.arange(a, b), tries[a:b])
        j = start[i] + np.arange(before, upto[b - 1]) - (upto - tries)[i]
        wanted = rest[i] - middle[j]
        k = np.minimum(np.searchsorted(first, wanted), len(first) - 1)
        found = first[k] == wanted
        yield [k[found], j[found], i[found]][:len(values)]
        a = b


def solutions(total: int, values: list[np.ndarray], times: list[np.ndarray],
              same: list[bool]) -> tuple[int, list[int]]:
    """How many sets of one debt from each block add up to ``total``, and one set's places in the blocks.

    ``values`` are sorted and ``times`` says how many debts have each. ``same`` says for each block but
    the first whether it is the block before it; then balances are taken in order, so that no set is
    counted twice.
    """
    count, example = 0, []
    for places in _fitting(total, values, same):
        ways = np.ones(len(places[0]), np.int64)
        equal = [together & (a == b) for together, a, b in zip(same, places, places[1:])]
        for n, own in enumerate(places):  # runs of one balance are chosen from the debts that have it
            run = np.ones(len(own), np.int64)
            for before in range(n - 1, -1, -1):
                run += np.logical_and.reduce(equal[before:n])
            ends = ~equal[n] if n < len(equal) else np.ones(len(own), bool)
            for chosen in range(1, n + 2):
                pick = ends & (run == chosen)
                ways[pick] *= _ways(times[n][own[pick]], chosen)
        count += int(ways.sum())
        if not example and ways.any():
            example = [int(p[np.argmax(ways > 0)]) for p in places]
    return count, example


def _blocks(debts: DataFrame) -> DataFrame:
    """GROUP, number, base, low, high and the sorted distinct balances (less ``base``, in units) with their counts."""
    distinct = debts.groupBy(*GROUP, "balance").agg(F.count("*").alias("times"))
    numbered = number_rows(distinct, ["balance"], "place", by=GROUP)
    base = F.floor(F.col("balance") / SPAN).cast("bigint") * SPAN
    unit = ((F.col("balance") - money("base")) * F.lit(Decimal(UNITS))).cast("bigint")
    number = F.struct("base", F.floor((F.col("place") - 1) / BLOCK).alias("part"))
    entries = F.sort_array(F.collect_list(F.struct(unit.alias("value"), "times")))
    return (numbered.withColumn("base", base).groupBy(*GROUP, number.alias("number"))
            .agg(F.min("balance").alias("low"), F.max("balance").alias("high"), entries.alias("entries"))
            .select(*GROUP, "number", "low", "high", F.col("entries.value").alias("values"), F.col("entries.times").alias("times")))


def _solved(lots: DataFrame, blocks: DataFrame, size: int) -> DataFrame:
    """(receipt_bill_id, solutions, balances) of receipts that ``size`` debts add up to; ``balances`` are one solution's."""
    rows, low, high, same = lots, F.lit(0), F.lit(0), []
    for i in range(size):
        rows = rows.join(blocks.select(*GROUP, *[F.col(c).alias(f"{c}{i}") for c in ("number", "low", "high", "values", "times")]), GROUP)
        if i:
            rows = rows.where(F.col(f"number{i - 1}") <= F.col(f"number{i}"))
        low, high = low + F.col(f"low{i}"), high + F.col(f"high{i}")
        # What is still to be added is positive, so sums may only be too large so far.
        rows = rows.where(low <= F.col("most"))
    rows = rows.where(high >= F.col("least")).select(
        "receipts", *[F.col(f"number{i}.base").alias(f"base{i}") for i in range(size)],
        *[(F.col(f"number{i - 1}") == F.col(f"number{i}")).alias(f"same{i}") for i in range(1, size)],
        *[F.col(f"{c}{i}") for c in ("values", "times") for i in range(size)])
    # The joins leave a group in one task. A fixed number of tasks, as the rows are few but long to try.
    rows = rows.repartition(int(lots.sparkSession.conf.get("spark.sql.shuffle.partitions")))

    def tried(batches):
        for batch in batches:
            found = []
            for row in range(batch.num_rows):
                cell = lambda name: batch.column(name)[row]
                arrays = lambda name: [cell(f"{name}{i}").values.to_numpy() for i in range(size)]
                values, times, bases = arrays("values"), arrays("times"), [cell(f"base{i}").as_py() for i in range(size)]
                for receipt in cell("receipts").as_py():
                    total = int(receipt["amount"] * UNITS) - sum(bases) * UNITS
                    if 0 <= total <= size * SPAN * UNITS:
                        count, places = solutions(total, values, times, [cell(f"same{i}").as_py() for i in range(1, size)])
                        if count:
                            found.append((receipt["id"], count, [
                                Decimal(int(v[p]) + b * UNITS).scaleb(-10) for v, p, b in zip(values, places, bases)]))
            yield pa.RecordBatch.from_arrays(
                [pa.array([f[i] for f in found], t) for i, t in enumerate(
                    (pa.int64(), pa.int64(), pa.list_(pa.decimal128(23, 10))))], names=["receipt_bill_id", "solutions", "balances"])

    return (rows.mapInArrow(tried, f"receipt_bill_id long, solutions long, balances array<{MONEY_TYPE}>")
            .groupBy("receipt_bill_id").agg(F.sum("solutions").alias("solutions"), F.min("balances").alias("balances")))


def receipt_exact_matches(items: DataFrame) -> DataFrame:
    """The one, two or three open debts each unmatched receipt was meant to pay, as they add up to exactly its amount.

    ``items`` are outstanding items with their header columns. Fewer debts go before more. Where
    several sets of that size fit, they are only counted.
    """
    shared_dir(items.sparkSession)
    receipts = (items.where("kind = 'cash' and balance < 0")
                .select(F.col("bill_id").alias("receipt_bill_id"), *GROUP, money(-F.col("balance")).alias("amount"))).checkpoint()
    debts = (items.where("kind in ('invoice', 'other') and balance > 0")
             .select(*GROUP, "kind_rank", "kind", "bill_id", "line_id", "balance")).checkpoint()
    blocks = _blocks(debts).checkpoint()
    left = number_rows(receipts, ["amount", "receipt_bill_id"], "place", by=GROUP)
    found = None
    for size in (1, 2, 3):
        lots = (left.groupBy(*GROUP, F.floor((F.col("place") - 1) / LOT).alias("lot"))
                .agg(F.min("amount").alias("least"), F.max("amount").alias("most"),
                     F.collect_list(F.struct(F.col("receipt_bill_id").alias("id"), "amount")).alias("receipts")))
        solved = _solved(lots, blocks, size).withColumn("size", F.lit(size)).checkpoint()
        left = left.join(solved, "receipt_bill_id", "left_anti")
        found = solved if found is None else found.unionByName(solved)
    # All debts with a balance of the only solution belong to it: of more, there would be several solutions.
    debt = F.struct("kind_rank", "bill_id", "line_id", "kind")
    listed = (receipts.join(found.where("solutions = 1"), "receipt_bill_id")
              .select("receipt_bill_id", *GROUP, F.explode(F.array_distinct("balances")).alias("balance"))
              .join(debts, [*GROUP, "balance"]).groupBy("receipt_bill_id").agg(F.sort_array(F.collect_list(debt)).alias("debts"))
              .select("receipt_bill_id", F.transform("debts", lambda d: F.struct(
                  d["kind"].alias("kind"), d["bill_id"].alias("bill_id"), d["line_id"].alias("line_id"))).alias("debts")))
    return (receipts.join(found.drop("balances"), "receipt_bill_id", "left").join(listed, "receipt_bill_id", "left")
            .select("receipt_bill_id", *GROUP, "amount", "size",
                    F.coalesce("solutions", F.lit(0)).cast("bigint").alias("solutions"), "debts"))
