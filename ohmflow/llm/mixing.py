"""Mixing of sources to target weights by hierarchical budgets.

Documents hang on a tree such as domain, language, source. A token budget is
handed down from the root: siblings get shares by weight, and what a branch
cannot fill goes to its siblings first, because a branch is never given more
than all its leaves can supply. A leaf supplies its documents in seeded epochs,
each in an order of its own; whole epochs are followed by the part of the next
one that fills the budget, up to the document that crosses it.

Levels that are null form branches of their own; a weight's path names them by
None. Repeated rows count each, also without an id. Rows without tokens cost
nothing and come with their leaf; a leaf without any tokens gives no rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from ohmflow.session import checkpoint_root, new_work_dir


def words(text: str = "text") -> Column:
    """About how many words a text has; at least 1."""
    return F.coalesce(F.length(text) - F.length(F.translate(text, " \n\t", "")) + 1, F.lit(1)).cast("long")


def budgets(leaves: DataFrame, levels: Sequence[str], weights: Mapping[tuple[str, ...], float], budget: float, epochs: int) -> DataFrame:
    """Add the column ``budget`` to leaves with their ``tokens``.

    ``weights`` are given by path from the root, relative to siblings; a node
    without one has weight 1.
    """
    none = "\x00"   # a null level is a level of its own
    given = F.create_map([F.lit(x) for path, w in weights.items() for x in ("\x1f".join(none if p is None else p for p in path), float(w))]) if weights else F.create_map(F.lit(""), F.lit(1.0))
    out = leaves.withColumn("budget", F.lit(float(budget)))
    for depth in range(1, len(levels) + 1):
        path = list(levels[:depth])
        nodes = out.groupBy(*path).agg((epochs * F.sum("tokens")).cast("double").alias("supply"), F.first("budget").alias("budget"))
        nodes = nodes.withColumn("weight", F.coalesce(given[F.array_join(F.array(*(F.col(c).cast("string") for c in path)), "\x1f", none)], F.lit(1.0)))
        siblings = Window.partitionBy(*path[:-1]) if depth > 1 else Window.partitionBy(F.lit(0))
        order = siblings.orderBy(F.col("supply") / F.greatest("weight", F.lit(1e-12)), path[-1])
        before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
        # The level to which all siblings fill up, as if those before this one were full and no other.
        level = (F.col("budget") - F.coalesce(F.sum("supply").over(before), F.lit(0.0))) / F.greatest(F.sum("weight").over(after), F.lit(1e-12))
        nodes = (nodes.withColumn("level", level).withColumn("level", F.max("level").over(siblings))
                 .select(*(F.col(c).alias(f"_{c}") for c in path), F.least("supply", F.greatest(F.col("weight") * F.col("level"), F.lit(0.0))).alias("_budget")))
        same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in path]
        out = out.join(nodes, same).withColumn("budget", F.col("_budget")).select(*levels, "tokens", "budget")
    return out


def mix(docs: DataFrame, levels: Sequence[str], weights: Mapping[tuple[str, ...], float], tokens: Column | None = None,
        budget_share: float = 1.0, epochs: int = 4, seed: int = 17) -> DataFrame:
    """The selected rows with all their columns and ``epoch``; a row comes back once for each epoch it is selected in.

    The budget is ``budget_share`` of all tokens. No row is used in more than
    ``epochs`` epochs. The order of an epoch follows from the seed and the rows'
    values, so equal rows stand side by side and the budget may end between them.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    branch = [f"level{i}" for i in range(len(levels))]
    # Stored once with a number for each row, which every later step reads alike.
    at = new_work_dir(spark, "mixed_rows")
    (docs.select(F.struct(*docs.columns).alias("row"), *(F.col(c).alias(b) for c, b in zip(levels, branch)), F.coalesce(words() if tokens is None else tokens, F.lit(0)).alias("tokens"),
                 F.xxhash64(*docs.columns).alias("values"), F.monotonically_increasing_id().alias("number")).write.parquet(at))
    stored = spark.read.parquet(at)
    rows = stored.drop("row")
    leaves = rows.groupBy(*branch).agg(F.sum("tokens").alias("tokens"))
    total = leaves.agg(F.sum("tokens")).first()[0] or 0
    plan = (budgets(leaves, branch, weights, budget_share * total, epochs).where("tokens > 0")
            .withColumn("whole", F.floor(F.col("budget") / F.col("tokens") + 1e-9).cast("int"))
            .withColumn("rest", F.greatest(F.col("budget") - F.col("whole") * F.col("tokens"), F.lit(0.0)))
            .select(*(F.col(c).alias(f"_{c}") for c in branch), "whole", "rest")).checkpoint()
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in branch]
    place = F.xxhash64(F.lit(seed), "whole", "values")

    # Where the last epoch ends: first to one of 4096 parts of its order, then to a row.
    ordered = rows.join(plan.where("rest > 0.5"), same).withColumn("place", place).withColumn("part", F.shiftright("place", 52)).drop(*(f"_{c}" for c in branch))
    parts = ordered.groupBy(*branch, "part").agg(F.sum("tokens").alias("in_part"), F.first("rest").alias("rest"))
    ends = F.sum("in_part").over(Window.partitionBy(*branch).orderBy("part"))
    last = (parts.withColumn("before", ends - F.col("in_part")).where("before < rest and before + in_part >= rest")
            .select(*(F.col(c).alias(f"_{c}") for c in branch), F.col("part").alias("_part"), "before"))
    inside = ordered.join(last, [*same, F.col("part") == F.col("_part")])
    sums = F.sum("tokens").over(Window.partitionBy(*branch).orderBy("place", "number").rowsBetween(Window.unboundedPreceding, 0))
    cuts = (inside.withColumn("sum", F.col("before") + sums - F.col("tokens")).where("sum < rest")
            .groupBy(*branch).agg(F.max(F.struct("place", "number")).alias("cut")).select(*(F.col(c).alias(f"of_{c}") for c in branch), "cut"))
    plan = plan.join(cuts, [F.col(f"_{c}").eqNullSafe(F.col(f"of_{c}")) for c in branch], "left").select(*(f"_{c}" for c in branch), "whole", "cut").checkpoint()
    times = F.col("whole") + F.coalesce((F.struct(place.alias("place"), "number") <= F.col("cut")).cast("int"), F.lit(0))
    return (stored.join(plan, same).select("row", F.explode(F.when(times > 0, F.sequence(F.lit(0), times - 1))).alias("epoch"))
            .select(*(F.col("row")[c].alias(c) for c in docs.columns if c != "epoch"), "epoch"))
