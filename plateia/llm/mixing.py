"""Mixing sources to target weights, by budgets that pass down a tree.

Documents sit in a tree of domain, language and source.  A token budget is split
at each node by the weights of its children.  A child that has too little text
leaves the rest of its share to its siblings; only what they cannot take either
has gone to other branches one level up already.  Each leaf then goes through its
documents in a seeded order, again in a new order for every epoch, until the next
document would exceed its budget.

Tokens are words: runs of characters other than ASCII white space.

Defined cases: names without a weight share the weight of ``OTHERS`` evenly, or have
weight 1 each if that is not given; children with weight 0 get nothing; a missing name is a child of its own; missing texts have no tokens and
come along with the documents around them; rows with equal ids share their place.
An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plateia.session import ensure_checkpoint_dir

LEVELS = ("domain", "lang", "source")
#: Stands in a table of weights for all names that it does not list, together.
OTHERS = "*"
#: A leaf's order is cut into so many slots, so that only one of them has to be added up document by document.
SLOTS = 4096
#: More leaves than this are joined without a broadcast.
BROADCAST_LEAVES = 50_000


def weight_of(level: str, weights: dict[str, dict[str, float]]) -> Column:
    """The weight of a node among its siblings; that of ``OTHERS`` is still to be shared."""
    found = F.lit(float(weights.get(level, {}).get(OTHERS, 1.0)))
    for name, weight in weights.get(level, {}).items():
        if name != OTHERS:
            found = F.when(F.col(level) == name, float(weight)).otherwise(found)
    return found


def share_others(nodes: DataFrame, parents: list[str], level: str, weights: dict[str, dict[str, float]]) -> DataFrame:
    """The nodes with the weight of ``OTHERS`` shared among the siblings with text that have none of their own."""
    if OTHERS not in weights.get(level, {}):
        return nodes
    listed = F.coalesce(F.col(level).isin([name for name in weights[level] if name != OTHERS]), F.lit(False))
    siblings = Window.partitionBy(*parents) if parents else Window.partitionBy(F.lit(0))
    sharing = F.greatest(F.sum((~listed & (F.col("room") > 0)).cast("int")).over(siblings), F.lit(1))
    return nodes.withColumn("weight", F.when(listed, F.col("weight")).otherwise(F.col("weight") / sharing))


def split_budget(nodes: DataFrame, parents: list[str]) -> DataFrame:
    """``nodes`` with their share of ``budget``, from their parent's budget, ``weight`` and ``room``.

    Siblings are filled in the order of room per weight.  Those that the common level
    covers take all their room; the others get the level times their weight.
    """
    siblings = Window.partitionBy(*parents) if parents else Window.partitionBy(F.lit(0))
    before = siblings.orderBy("ratio", LEVELS[len(parents)]).rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("budget") - F.coalesce(F.sum("room").over(before), F.lit(0))
    weight_left = F.sum("weight").over(siblings) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    return (nodes.where("weight > 0").withColumn("ratio", F.col("room") / F.col("weight"))
                 .withColumn("level", left / weight_left)
                 .withColumn("level", F.max(F.when(F.col("ratio") > F.col("level"), F.col("level"))).over(siblings))
                 .withColumn("budget", F.when(F.col("ratio") <= F.coalesce("level", "ratio"), F.col("room"))
                                        .otherwise(F.col("level") * F.col("weight")))
                 .drop("ratio", "level", "weight"))


def leaf_budgets(supply: DataFrame, budget_share: float, epochs: int, weights: dict[str, dict[str, float]]) -> DataFrame:
    """Each leaf's ``budget`` from its ``tokens``; the whole budget is a share of all tokens."""
    weighted = F.lit(True)
    for level in LEVELS:
        weighted = weighted & (weight_of(level, weights) > 0)
    supply = supply.withColumns({"all_tokens": F.col("tokens"), "tokens": F.when(weighted, F.col("tokens")).otherwise(0)})
    budgets = supply.agg(F.least(F.sum("all_tokens") * float(budget_share), F.sum("tokens") * float(epochs)).alias("budget"))
    for depth, level in enumerate(LEVELS):
        parents, here = list(LEVELS[:depth]), list(LEVELS[:depth + 1])
        nodes = supply.groupBy(*here).agg((F.sum("tokens") * epochs).alias("room")).withColumn("weight", weight_of(level, weights))
        nodes = share_others(nodes, parents, level, weights)
        if parents:
            nodes = nodes.alias("n").join(budgets.alias("p"), [F.col(f"n.{p}").eqNullSafe(F.col(f"p.{p}")) for p in parents])
            nodes = nodes.select(*(F.col(f"n.{name}") for name in here), "n.room", "n.weight", "p.budget")
        else:
            nodes = nodes.join(F.broadcast(budgets))  # one row
        budgets = split_budget(nodes, parents).select(*here, "budget")
    return budgets


def order_in(epoch: Column | str, seed: int) -> Column:
    """A document's place in the order of an epoch."""
    return F.xxhash64(F.lit(seed), epoch, "doc_id")


def with_leaf(rows: DataFrame, leaves: DataFrame, small: bool) -> DataFrame:
    """The rows with the columns of their leaf."""
    leaves = leaves.withColumnsRenamed({level: f"_{level}" for level in LEVELS})
    same = [rows[level].eqNullSafe(leaves[f"_{level}"]) for level in LEVELS]
    return rows.join(F.broadcast(leaves) if small else leaves, same).drop(*(f"_{level}" for level in LEVELS))


def mix(docs: DataFrame, domain: Column, weights: dict[str, dict[str, float]], budget_share: float,
        epochs: int = 1, seed: int = 0) -> DataFrame:
    """The selected documents with all their columns and the ``epoch`` that each row belongs to.

    ``domain`` names a document's domain; ``weights`` has a table of weights for each
    of the levels; ``budget_share`` is the budget as a share of all tokens, and no
    document is taken more than ``epochs`` times.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    words = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")
    rows = docs.select("doc_id", domain.alias("domain"), "lang", "source", words.alias("tokens")).checkpoint()
    supply = rows.groupBy(*LEVELS).agg(F.sum("tokens").alias("tokens"))
    budgets = leaf_budgets(supply, budget_share, epochs, weights).withColumnRenamed("budget", "leaf_budget")
    leaves = supply.alias("s").join(budgets.alias("b"), [F.col(f"s.{x}").eqNullSafe(F.col(f"b.{x}")) for x in LEVELS])
    whole = F.when(F.col("tokens") > 0, F.floor(F.col("leaf_budget") / F.col("tokens") + 1e-9)).otherwise(0)
    leaves = (leaves.select(*(F.col(f"s.{x}") for x in LEVELS), "tokens", "leaf_budget").withColumn("whole", whole)
                    .select(*LEVELS, "whole", (F.col("leaf_budget") - F.col("whole") * F.col("tokens")).alias("rest")).checkpoint())
    small = leaves.count() <= BROADCAST_LEAVES

    # The leaf's last, partial epoch ends in the first slot that its rest does not cover.
    leaf = Window.partitionBy(*LEVELS)
    placed = with_leaf(rows, leaves, small).withColumn("place", order_in("whole", seed))
    placed = placed.withColumn("slot", F.shiftright("place", 64 - SLOTS.bit_length() + 1))
    slots = (placed.groupBy(*LEVELS, "rest", "slot").agg(F.sum("tokens").alias("tokens"))
                   .withColumn("through", F.sum("tokens").over(leaf.orderBy("slot")))
                   .where("through > rest").withColumn("first", F.min("slot").over(leaf)).where("slot = first")
                   .select(*LEVELS, F.col("slot").alias("last_slot"), (F.col("through") - F.col("tokens")).alias("before")))
    ending = with_leaf(placed, slots, small).where("slot = last_slot")
    through = F.col("before") + F.sum("tokens").over(leaf.orderBy("place", "doc_id"))
    beyond = (ending.withColumn("through", through).where("through > rest")
                    .groupBy(*LEVELS).agg(F.min("place").alias("stop")))
    ends = (leaves.alias("l").join(beyond.alias("e"), [F.col(f"l.{x}").eqNullSafe(F.col(f"e.{x}")) for x in LEVELS], "left")
                  .select(*(F.col(f"l.{x}") for x in LEVELS), F.col("whole").alias("_whole"), F.col("rest").alias("_rest"),
                          F.col("stop").alias("_stop")).checkpoint())

    kept = [name for name in docs.columns if name != "epoch"]
    found = with_leaf(docs.drop("domain").select("*", domain.alias("domain")), ends, small)
    last = (F.col("_rest") > 0) & F.coalesce(order_in("_whole", seed) < F.col("_stop"), F.lit(True))
    times = (F.col("_whole") + last.cast("int")).cast("int")
    numbers = F.filter(F.sequence(F.lit(0), F.lit(epochs)), lambda n: n < times)
    return found.select(*kept, F.explode(numbers).alias("epoch"))
