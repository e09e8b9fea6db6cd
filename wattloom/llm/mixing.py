"""Mixing sources to target weights by weighted fair queueing, with built-in functions alone.

Each source is a queue of its documents in a shuffled order, which starts over when it runs out. A document's virtual
finish time is the words that its source has sent up to its end, divided by the source's target. Sorting all entries
by that time interleaves the sources, so that every prefix of the mix has the target proportions to within one
document per source. The mix is the longest prefix that fits the budget.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log1p,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from wattloom.llm.partitioning import (
    Materializer,
    explode_salts,
    row_key,
    deduplicate_by_row_key,
    running_total,
    with_salt,
    salt_bitmask_agg,
    steps,
)
from wattloom.llm.text import word_count
from wattloom.storage.scratch import materialize

# Queues and the merged stream are summed in blocks: at least this many, of about this many rows at most.
MIN_BLOCKS = 1 << 10
BLOCK_ROWS = 1 << 20

# Gives the weight of each row of a table with one row per source, from its `source` column.
WeightFunction = Callable[[Column], Column]


def named_weights(
    weights: Mapping[str | None, float], others: float = 0.0
) -> WeightFunction:
    """Weights by source name, where None stands for the null source."""

    def weigh(source: Column) -> Column:
        def add(rest: Column, name: str | None) -> Column:
            return when(source.eqNullSafe(name), float(weights[name])).otherwise(rest)

        return reduce(add, weights, lit(others))

    return weigh


def cyclic_weights(*cycle: float) -> WeightFunction:
    """Weights dealt in turn to the sources in code point order, with the null source last."""

    def weigh(source: Column) -> Column:
        turn = row_number().over(Window.orderBy(source.asc_nulls_last())) - 1
        return array(*map(lit, cycle))[turn % len(cycle)]

    return weigh


@dataclass(frozen=True)
class MixConfig:
    """What a mix should hold.

    Attributes:
        weights: the share of each source. One whose weight is null or not positive is left out.
        budget: the words of the mix, as a multiple of the words of the corpus.
        max_epochs: how often a document may be taken. A target beyond that is shared among the other sources.
        seed: decides the order within each source.
    """

    weights: WeightFunction
    budget: float = 1.0
    max_epochs: int = 3
    seed: int = 0


def plan_mix(docs: DataFrame, recipe: MixConfig) -> DataFrame:
    """What the mix takes of each row, which needs a `source`.

    Returns `doc_id`, `source`, the row's `size` and its source's `source_size` and `target` in words, the words
    `taken` with repeats counted, and the `positions` in the mix, also in words, at which its copies start.

    Documents are taken whole. A null or empty text has size 0 and is never taken. Null is a source like any other.
    Repeated rows and rows without an id are each a document. Equal finish times go in the order of the sources, null
    first, so reruns agree however the input is partitioned. An empty table gives no rows.
    """
    plan = _build_mix_plan(docs, recipe)
    return plan.select(
        "row_key.doc_id",
        "queue.source",
        "size",
        "source_size",
        "target",
        "taken",
        "positions",
    )


def mix_documents(
    docs: DataFrame, recipe: MixConfig, position: str | None = None
) -> DataFrame:
    """The rows that `plan_mix` takes, with all their columns, each as often as it is taken.

    If `position` names a column, it is set to each copy's position, by which the rows sort into training order.
    Rows that agree in id, text and source are repeats of one row, and all get the other columns of one of them.
    """
    taken = (
        _build_mix_plan(docs, recipe).filter("taken > 0").select("row_key", "positions")
    )
    rows = deduplicate_by_row_key(docs, row_key("text", "source")).join(
        taken, "row_key"
    )
    copies = rows.select("row", explode("positions").alias("position"))
    if position:
        copies = copies.select(
            col("row").withField(position, col("position")).alias("row")
        )
    return copies.select("row.*")


def source_targets(sources: DataFrame, recipe: MixConfig) -> DataFrame:
    """Add each source's `target` to a table of `source` and `source_size`: its share of the budget, up to its cap.

    Sources reach their caps in the order of cap over weight. Suppose those before some source are capped and the
    others share the rest by weight: the largest share per weight of all such suppositions is the true one.
    """
    weighed = sources.withColumn(
        "weight", greatest(recipe.weights(col("source")).cast("double"), lit(0.0))
    )
    cap = col("source_size") * recipe.max_epochs
    in_turn = Window.orderBy(try_divide(cap, "weight").asc_nulls_last(), "source")
    earlier = in_turn.rowsBetween(Window.unboundedPreceding, -1)
    everyone = in_turn.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    words_left = recipe.budget * F.sum("source_size").over(everyone) - zeroifnull(
        F.sum(cap).over(earlier)
    )
    weight_left = F.sum("weight").over(everyone) - zeroifnull(
        F.sum("weight").over(earlier)
    )
    supposed = weighed.withColumn("level", try_divide(words_left, weight_left))
    share = col("weight") * zeroifnull(F.max("level").over(everyone))
    return supposed.select(
        *sources.columns, least(cap.cast("double"), share).alias("target")
    )


def _build_mix_plan(docs: DataFrame, recipe: MixConfig) -> DataFrame:
    with steps(docs.sparkSession) as keep:
        # Inside a struct, a null source joins like any other.
        queue = struct("source").alias("queue")
        sized = keep(
            docs.select(
                row_key("text", "source"), queue, word_count("text").alias("size")
            )
        )
        blocks = max(MIN_BLOCKS, sized.count() * recipe.max_epochs // BLOCK_ROWS)
        queued = keep(_build_source_queues(sized, recipe, blocks, keep))

        # A document with words is the only one that ends at its place in its queue.
        place = ["queue", "sent", "size"]
        copies = (
            _schedule_within_budget(queued, recipe, blocks)
            .groupBy(*place)
            .agg(collect_list("position").alias("positions"))
        )
        positions = sort_array(coalesce("positions", array().cast("array<long>")))
        planned = queued.join(copies, place, "left").withColumn("positions", positions)
        return materialize(
            planned.withColumn("taken", size("positions") * col("size")), bounded=False
        )


def _build_source_queues(
    sized: DataFrame, recipe: MixConfig, blocks: int, keep: Materializer
) -> DataFrame:
    """Each document with its source's figures, and the words `sent` by the end of its first turn."""
    sized = with_salt(sized, "row_key")
    sources = sized.groupBy("queue").agg(
        F.sum("size").alias("source_size"), salt_bitmask_agg()
    )
    targets = source_targets(sources.withColumn("source", col("queue.source")), recipe)
    targets = keep(
        targets.withColumn(
            "budget", F.round(F.sum("target").over(Window.partitionBy()))
        )
    )

    drawn = sized.withColumn("draw", xxhash64(lit(recipe.seed), "row_key"))
    blocked = drawn.withColumn("block", floor(col("draw") / 2.0**64 * blocks))
    queued = running_total(
        blocked, col("size"), ["queue"], "block", ["draw", "row_key", "size"]
    )
    return queued.join(explode_salts(targets), ["queue", "salt"]).select(
        "row_key",
        "queue",
        "size",
        col("running_total").alias("sent"),
        "source_size",
        "target",
        "budget",
    )


def _schedule_within_budget(
    queued: DataFrame, recipe: MixConfig, blocks: int
) -> DataFrame:
    """The entries of all queues and epochs that fit the budget, each with its `position` in the mix."""
    epoch = explode(sequence(lit(0), lit(recipe.max_epochs - 1)))
    entries = queued.filter("size > 0 AND target > 0").withColumn("epoch", epoch)
    timed = entries.withColumn("finish", expr("(epoch * source_size + sent) / target"))
    # Queues send at a steady rate, so equal spans of time make even ranges, and the sort needs no sample. The budget
    # runs out near time 1; the logarithm keeps the number of ranges small long after that.
    ranged = timed.withColumn("range", floor(log1p("finish") * blocks))
    merged = running_total(
        ranged, col("size"), [], "range", ["finish", "queue", "epoch", "sent"]
    )
    return merged.filter("running_total <= budget").withColumn(
        "position", col("running_total") - col("size")
    )
