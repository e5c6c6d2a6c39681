"""Document lineage: which contract a delivery or order came from.

Links are rows (source_type, source_line_id, target_type, target_line_id) between document
lines of types such as 'contract', 'order' and 'delivery'.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.money import money, zero_if_null
from ledgerspark.operators.sizing import is_small


def _hop(links: DataFrame, source_type: str, target_type: str, src: str, dst: str) -> DataFrame:
    return (links.where((F.col("source_type") == source_type)
                        & (F.col("target_type") == target_type))
            .select(F.col("source_line_id").alias(src), F.col("target_line_id").alias(dst))
            .distinct())


def trace_contracts(line_links: DataFrame) -> DataFrame:
    """Each delivery line with the distinct contract lines two hops back through order lines.

    Columns: delivery_line_id, contract_line_id.
    """
    to_order = _hop(line_links, "contract", "order", "contract_line_id", "order_line_id")
    to_delivery = _hop(line_links, "order", "delivery", "order_line_id", "delivery_line_id")
    return (to_order.join(to_delivery, "order_line_id")
            .select("delivery_line_id", "contract_line_id").distinct())


def committed_by_lineage(current: DataFrame, contracts: DataFrame, line_links: DataFrame,
                         contract_lines: DataFrame, delivery_lines: DataFrame) -> DataFrame:
    """Committed amounts per contract found by following line links forward.

    ``contract_lines`` maps (contract_id, line_id) and ``delivery_lines`` (delivery_id,
    line_id). A submitted or approved delivery counts once, in full, for every contract it
    reaches; a contract reaching nothing has 0. Columns: contract_id, committed.
    """
    reach = trace_contracts(line_links)
    cl = contract_lines.select("contract_id", F.col("line_id").alias("contract_line_id"))
    dl = delivery_lines.select("delivery_id", F.col("line_id").alias("delivery_line_id"))
    pairs = (reach.join(cl, "contract_line_id").join(dl, "delivery_line_id")
             .select("contract_id", "delivery_id").distinct())
    committed_rows = current.where(F.col("doc_status").isin("B", "C")).select(
        "delivery_id", zero_if_null("amount").alias("amount"))
    sums = (pairs.join(committed_rows, "delivery_id")
            .groupBy("contract_id").agg(money(F.sum("amount")).alias("committed")))
    return (contracts.select("contract_id").join(sums, "contract_id", "left")
            .select("contract_id", zero_if_null("committed").alias("committed")))


def lineage_closure(line_links: DataFrame, origin_type: str = "contract",
                    origins: DataFrame | None = None) -> DataFrame:
    """Every document line reachable from an ``origin_type`` line, through any number of hops.

    Breadth-first: each round joins the newly reached lines to the links and keeps the pairs
    not seen before. There are finitely many (line, origin) pairs and each round adds only new
    ones, so the loop ends, cycles included, when a round adds nothing; there is no limit on
    the number of hops. ``origins`` (line_id, origin_line_id) gives origin lines another id, such
    as their document's, and leaves out lines it lacks. Every few rounds the result is checkpointed to keep the plan short.
    Columns: line_type, line_id, origin_line_id, hops (the fewest hops from that origin).
    """
    from ledgerspark.session import shared_dir
    shared_dir(line_links.sparkSession)
    edges = line_links.select(
        F.col("source_type").alias("_st"), F.col("source_line_id").alias("_sid"),
        F.col("target_type").alias("line_type"), F.col("target_line_id").alias("line_id")
    ).distinct()
    starts = edges.where(F.col("_st") == origin_type)
    if origins is None:
        starts = starts.withColumn("origin_line_id", F.col("_sid"))
    else:
        starts = starts.join(origins.withColumnRenamed("line_id", "_sid"), "_sid")
    frontier = (starts.select("line_type", "line_id", "origin_line_id", F.lit(1).alias("hops"))
                .distinct()).checkpoint(eager=True)
    reached = frontier
    key = ["line_type", "line_id", "origin_line_id"]
    step = 1
    while not frontier.isEmpty():
        step += 1
        nxt = (frontier.select(F.col("line_type").alias("_st"), F.col("line_id").alias("_sid"),
                               "origin_line_id")
               .join(edges, ["_st", "_sid"])
               .select("line_type", "line_id", "origin_line_id")
               .distinct())
        fresh = nxt.join(reached.select(*key), key, "left_anti").withColumn("hops", F.lit(step))
        frontier = fresh.checkpoint(eager=True)
        reached = reached.unionByName(frontier)
        if step % 4 == 0:
            reached = reached.checkpoint(eager=True)
    return reached


def contract_order_stamp(orders: DataFrame, sources: DataFrame,
                         contracts: DataFrame) -> DataFrame:
    """Stamps every order of a conversion with its first source contract's id and record.

    ``orders`` has (conversion_id, order_id); ``sources`` has (conversion_id, position,
    contract_id). The first source is the one with the smallest position; a conversion without
    sources gives NULL. Columns: conversion_id, order_id, contract_id, contract.
    """
    first = (sources.groupBy("conversion_id")
             .agg(F.min(F.struct("position", "contract_id")).alias("_first"))
             .select("conversion_id", F.col("_first.contract_id").alias("contract_id")))
    record = contracts.select(
        "contract_id", F.struct("contract_no", "cap", "credit_flag").alias("contract"))
    # Many orders may come from one contract: broadcast the records when the contracts are few.
    if is_small(contracts):
        record = F.broadcast(record)
    stamped = orders.select("conversion_id", "order_id").join(first, "conversion_id", "left")
    return (stamped.join(record, "contract_id", "left")
            .select("conversion_id", "order_id", "contract_id", "contract"))


def contract_audit(current: DataFrame, line_links: DataFrame) -> DataFrame:
    """Each current delivery's stamped contract against the contracts its lines came from.

    ``outcome``: ``none`` (no stamp, none traced), ``unstamped`` (only traced), ``untraced``
    (only stamped), ``agrees``, ``several`` (the stamped one and others) or ``differs``.
    Columns: delivery_id, contract_id, traced_contracts, outcome.
    """
    contracts = (line_links.where("source_type = 'contract' and contract_id is not null")
                 .select(F.col("source_line_id").alias("line_id"),
                         F.col("contract_id").alias("origin_line_id")).distinct())
    lines = (line_links.where("target_type = 'delivery' and delivery_id is not null")
             .select(F.col("target_line_id").alias("line_id"), "delivery_id").distinct())
    traced = (lineage_closure(line_links, origins=contracts).where("line_type = 'delivery'")
              .join(lines, "line_id").select("delivery_id", F.col("origin_line_id").alias("_from"))
              .distinct())
    stamp, number = F.col("contract_id"), F.col("traced_contracts")
    found = (current.select("delivery_id", "contract_id").join(traced, "delivery_id", "left")
             .groupBy("delivery_id", "contract_id")
             .agg(F.count("_from").alias("traced_contracts"),
                  F.coalesce(F.max(F.col("_from") == stamp), F.lit(False)).alias("_same")))
    outcome = (F.when(stamp.isNull(), F.when(number == 0, "none").otherwise("unstamped"))
               .when(number == 0, "untraced").when(~F.col("_same"), "differs")
               .when(number == 1, "agrees").otherwise("several"))
    return found.select("delivery_id", "contract_id", "traced_contracts", outcome.alias("outcome"))
