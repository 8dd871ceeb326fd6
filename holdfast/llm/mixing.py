"""Mixing sources to target weights by pivotal dependent rounding (Deville and Tillé, 1998), in built-in functions.

A source whose target is 1.4 times its size gives every document one copy, and a second with probability 0.4.
Independent draws would miss the target by a margin that grows with the source. Here two undecided documents
duel: expected size moves at random from one to the other, leaving their sum and each one's expectation as they
are, until one is certain to be taken or left. The other goes on to the next duel, up a reduction tree.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm.frames import join_results, skew_safe_join, uniform
from holdfast.operators.ordering import add_global_row_number, running_totals
from holdfast.sources.scratch import checkpoint_df

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def word_count(text: str = "text") -> Column:
    """The number of runs of characters other than ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def compute_document_sizes(
    documents: DataFrame,
    size: Column,
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """``doc_id``, ``source`` and ``size``, checkpointed so that texts are read once. Null or negative sizes are 0."""
    size = F.greatest(size.cast("long"), F.lit(0)).alias("size")
    return checkpoint_df(
        documents.select(
            F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), size
        )
    )


def assign_cyclic_weights(sizes: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """``source`` and ``weight``: the sources in code point order, null last, take the weights of ``cycle`` in turn."""
    ranked = add_global_row_number(
        sizes.select("source").distinct(), [F.col("source").asc_nulls_last()]
    )
    turn = ((F.col("place") - 1) % len(cycle)).cast("int")
    return ranked.select(
        "source", F.lit([float(weight) for weight in cycle])[turn].alias("weight")
    )


def compute_source_targets(
    sizes: DataFrame, weights: DataFrame, share: float = 1.0, max_copies: int = 3
) -> DataFrame:
    """``source``, ``documents``, ``source_size`` and ``target``, where the targets add up to ``share`` of all sizes.

    Targets follow the weights, but stop at ``max_copies`` times their source's size; the others share the excess.
    Null is a source like any other. A source with no weight, or one that is not positive and finite, has target 0.
    Repeated weights of a source add up.
    """
    weight = F.col("weight").cast("double")
    usable = weights.filter((weight > 0) & (weight < float("inf"))).select(
        "source", weight.alias("weight")
    )
    sources = (
        sizes.select("source", "size")
        .unionByName(usable, allowMissingColumns=True)
        .groupBy("source")
        .agg(
            F.count("size").alias("documents"),
            F.sum("size").alias("source_size"),
            F.sum("weight").alias("weight"),
        )
        .filter(F.col("documents") > 0)
        .fillna({"weight": 0.0})
    )
    # Sources fill up in this order. Supposing that those before a source are full gives a lower bound on the target
    # per unit of weight, and the bound is met at the first source that is not full: no rounds of resharing are needed.
    filling = [F.try_divide("source_size", "weight").asc_nulls_last(), F.col("source")]
    ordered = running_totals(sources, [], filling, ["source_size", "weight"])
    size_left = share * F.col("source_size_total") - max_copies * (
        F.col("source_size_so_far") - F.col("source_size")
    )
    weight_left = F.col("weight_total") - F.col("weight_so_far") + F.col("weight")
    level = (
        ordered.filter(F.col("weight") > 0)
        .agg(F.max(size_left / weight_left))
        .first()[0]
        or 0.0
    )
    target = F.least(F.col("weight") * level, F.col("source_size") * float(max_copies))
    return sources.select("source", "documents", "source_size", target.alias("target"))


def _pivotal_step(state: Column, entrant: Column) -> Column:
    """Settle either the open document of ``state`` or the entrant. ``mass`` is a size times its probability."""
    holder = state["open"]
    total = holder["mass"] + entrant["mass"]
    most = F.least(total, holder["size"])
    least = F.greatest(total - entrant["size"], F.lit(0.0))

    def outcome(winner: Column, loser: Column) -> Column:
        filled = F.struct(
            loser.withField("mass", total - winner["size"]).alias("open"),
            F.array_append(state["taken"], winner["key"]).alias("taken"),
        )
        drained = F.struct(
            winner.withField("mass", total).alias("open"), state["taken"].alias("taken")
        )
        return F.when(total >= winner["size"], filled).otherwise(drained)

    holder_wins = entrant["draw"] * (most - least) < holder["mass"] - least
    return F.when(holder_wins, outcome(holder, entrant)).otherwise(
        outcome(entrant, holder)
    )


def pivotal_sample(units: DataFrame, seed: int = 0, fan_in: int = 256) -> DataFrame:
    """The ``key`` of the units drawn, each with its ``probability``, keeping the expected ``size`` of each ``source``.

    ``units`` has one row per key, and ``documents`` is at least the number of units in its source. A node of the tree
    holds about ``fan_in`` units, whatever the size of their source. The one unit that is still open at a source's root
    is rounded to the nearest, so the size drawn is off by at most half of that unit.
    """
    if fan_in < 2:
        raise ValueError(f"A node must combine at least two units, not {fan_in}")
    nodes = F.ceil(F.col("documents") / fan_in)
    undecided = units.select(
        "source",
        "key",
        F.col("size").cast("double").alias("size"),
        (F.col("size") * F.col("probability")).alias("mass"),
        nodes.alias("nodes"),
        F.pmod(F.xxhash64(F.lit(seed), "key"), nodes).alias("node"),
    )
    no_keys = F.array().cast(f"array<{units.schema['key'].dataType.simpleString()}>")
    taken = []
    while not taken or not undecided.isEmpty():
        level = F.lit(len(taken))
        turn, draw = (
            uniform(F.lit(seed), F.lit(use), level, "key").alias(use)
            for use in ("turn", "draw")
        )
        entrants = F.sort_array(
            F.collect_list(F.struct(turn, draw, "key", "size", "mass"))
        )
        first = F.struct(F.col("entrants")[0].alias("open"), no_keys.alias("taken"))
        settled = checkpoint_df(
            undecided.groupBy("source", "nodes", "node")
            .agg(entrants.alias("entrants"))
            .withColumn(
                "result",
                F.aggregate(
                    F.slice("entrants", 2, F.size("entrants")), first, _pivotal_step
                ),
            )
            .drop("entrants")
        )
        last = F.col("result.open")
        rounds_up = (F.col("nodes") == 1) & (2 * last["mass"] >= last["size"])
        keys = F.when(rounds_up, F.array_append("result.taken", last["key"])).otherwise(
            F.col("result.taken")
        )
        taken.append(settled.select(F.explode(keys).alias("key")))
        undecided = settled.filter(F.col("nodes") > 1).select(
            "source",
            *(last[name].alias(name) for name in ("key", "size", "mass")),
            F.ceil(F.col("nodes") / fan_in).alias("nodes"),
            F.floor(F.col("node") / fan_in).alias("node"),
        )
    return reduce(DataFrame.union, taken)


def plan_mix(
    sizes: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
    fan_in: int = 256,
) -> DataFrame:
    """Add ``source_size``, ``target``, ``copies`` and ``taken`` (copies times size) to the rows of :func:`measure`.

    Each source's taken size is within half of its largest document of its target (see :func:`source_targets`).
    The plan depends on the rows and the seed alone, not on their order or partitioning. A document of size 0 adds
    nothing and gets no copy. Rows with the same id and source, null included, are rounded together as one document.
    """
    if share < 0 or max_copies < 1:
        raise ValueError(
            "The share must not be negative, and at least one copy must be allowed"
        )
    targets = (
        compute_source_targets(sizes, weights, share, max_copies)
        .withColumn("group", F.struct("source"))
        .drop("source")
    )
    keyed = sizes.withColumns(
        {"group": F.struct("source"), "key": F.struct("doc_id", "source")}
    )
    rate = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(
        0.0
    )
    rated = skew_safe_join(keyed, targets, ["group"], "doc_id")

    units = (
        rated.filter(rate % 1 > 0)
        .groupBy("key", "source", "documents", (rate % 1).alias("probability"))
        .agg(F.sum("size").alias("size"))
    )
    extras = pivotal_sample(units, seed, fan_in).withColumn("extra", F.lit(1))
    copies = (
        F.when(F.col("size") > 0, F.floor(rate) + F.coalesce("extra", F.lit(0)))
        .otherwise(0)
        .cast("int")
    )
    return rated.join(extras, "key", "left").select(
        *sizes.columns,
        "source_size",
        "target",
        copies.alias("copies"),
        (copies * F.col("size")).alias("taken"),
    )


def apply_mix(
    documents: DataFrame,
    plan: DataFrame,
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """Each row as often as the plan says, numbered from 0 in ``copy``, which replaces a column of that name."""
    copies = plan.groupBy(F.struct("doc_id", "source").alias("key")).agg(
        F.max("copies").alias("copy")
    )
    key = F.struct(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"))
    chosen = join_results(documents, key, copies.filter(F.col("copy") > 0), "inner")
    return chosen.withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("copy") - 1)))
