"""Cancelling debts that run in circles between the organisations of a group."""

from __future__ import annotations

from collections import defaultdict
from decimal import Decimal

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.money import money


def cancel_circles(debts: dict[tuple, Decimal]) -> dict[tuple, Decimal]:
    """What is left of ``debts`` (debtor, creditor: amount) once no chain of them leads back to its start.

    A path of debts is followed until it meets itself, and the circle's smallest debt is taken off all
    of it. A path that ends instead has a last debt that lies in no circle: it stays.
    """
    open_debts: dict[object, dict] = defaultdict(dict)
    for (debtor, creditor), amount in debts.items():
        if amount > 0:
            open_debts[debtor][creditor] = amount
    left = dict.fromkeys(debts, Decimal(0))
    for start in list(open_debts):
        path = [start]
        while path:
            creditor = next(iter(open_debts[path[-1]]), None)
            if creditor is None:
                ended = path.pop()
                if path:
                    left[path[-1], ended] = open_debts[path[-1]].pop(ended)
            elif creditor in path:
                circle = path[path.index(creditor):]
                steps = list(zip(circle, [*circle[1:], creditor]))
                least = min(open_debts[a][b] for a, b in steps)
                for a, b in steps:
                    open_debts[a][b] -= least
                    if not open_debts[a][b]:
                        del open_debts[a][b]
                path = path[:path.index(creditor) + 1]
            else:
                path.append(creditor)
    return left


def intercompany_netting(balances: DataFrame) -> DataFrame:
    """Debts between organisations and what remains of them after cancelling circles.

    ``balances`` are rows (creditor_org_id, debtor_org_id, currency_id, ar_balance); a negative balance
    is a debt the other way. Each currency is one task: it has at most one debt per pair of the group's
    own organisations, however many bills there are.
    """
    owes = F.col("ar_balance") > 0
    debts = (balances.where("ar_balance <> 0")
             .groupBy(F.when(owes, F.col("debtor_org_id")).otherwise(F.col("creditor_org_id")).alias("debtor_org_id"),
                      F.when(owes, F.col("creditor_org_id")).otherwise(F.col("debtor_org_id")).alias("creditor_org_id"),
                      "currency_id").agg(money(F.sum(F.abs("ar_balance"))).alias("owed")))

    def netted(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["debtor_org_id", "creditor_org_id"], ignore_index=True)
        pairs = list(zip(frame["debtor_org_id"], frame["creditor_org_id"]))
        left = cancel_circles(dict(zip(pairs, frame["owed"])))
        return frame.assign(remaining=[left[p] for p in pairs])

    return debts.groupBy("currency_id").applyInPandas(
        netted, "debtor_org_id long, creditor_org_id long, currency_id long, owed decimal(23,10), remaining decimal(23,10)")
