"""Temperature mixing: flatten the token shares of a corpus's sources, and draw documents to match.

A source with the share ``p`` gets a weight proportional to ``p ** exponent``. At 1 the corpus stays as it
is, and at 0 all sources weigh the same. Only built-in expressions are used, and texts are not shuffled
while the table of sources is small enough to broadcast.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    regexp_count,
    sequence,
    struct,
    when,
    xxhash64,
)

from wordspan.llm.rows import unique_column_name
from wordspan.scaling.joins import Lookup
from wordspan.scaling.ordering import compute_running_totals
from wordspan.scaling.workspace import stage

# One aggregate over the sources tries all the midpoints that five halvings of the interval could ask for.
_SECTIONS_PER_PASS = 32
_BISECTION_PASSES = 4


@dataclass(frozen=True)
class Mixture:
    """The outcome of :func:`mix_sources`.

    ``weights`` has ``source, tokens, weight, budget`` for each source. ``documents`` has a row per draw: the
    input's columns, ``epoch`` (the pass over its source, from 0) and ``block_order``. Sorting a source's
    rows by those two gives the order in which its blocks are read.
    """

    exponent: float
    weights: DataFrame
    documents: DataFrame


def count_word_tokens() -> Column:
    """The default measure of a document: its whitespace-separated words, and one token that ends it."""
    return coalesce(regexp_count("text", lit(r"\S+")), lit(0)) + 1


def mix_sources(
    documents: DataFrame,
    target_entropy: float = 0.95,
    max_epochs: float = 2.0,
    budget_share: float = 1.0,
    tokens: Column | None = None,
    block_tokens: int = 100_000,
    seed: int = 0,
) -> Mixture:
    """Draw ``budget_share`` times the tokens of ``doc_id, text, source`` rows, with tempered source weights.

    The exponent is lowered from 1 until the entropy of the weights reaches ``target_entropy``, as a share of
    the highest possible, or until some source would be read more than ``max_epochs`` times. A target of 1
    leaves it to the repetition limit alone. A corpus that is even enough already keeps its shares.

    Documents are hashed into blocks of about ``block_tokens``, and each epoch reads a source's blocks in a
    new seeded order. The last epoch ends before the first document that would overrun the source's budget.
    The draw depends on the rows and the seed, not on their partitioning.

    A null source is a source of its own. Every row counts as at least one token, so null and empty texts
    are drawn like others. Rows with the same source and id are drawn together; a null id stands for the text.
    A very long text is drawn whole or not at all, and sources of equal size get equal weights.
    An empty table gives an empty mixture. Input columns named ``epoch`` or ``block_order`` are replaced.
    """
    if not 0 <= target_entropy <= 1:
        raise ValueError("target_entropy must be between 0 and 1.")
    if not 0 < budget_share <= max_epochs:
        raise ValueError("budget_share must be positive, and cannot exceed max_epochs.")
    size = greatest(count_word_tokens() if tokens is None else tokens, lit(1)).cast(
        "long"
    )
    draw = xxhash64(lit(seed), "doc_id", when(col("doc_id").isNull(), col("text")))
    sized = stage(documents.select("source", draw.alias("draw"), size.alias("tokens")))
    sources = stage(sized.groupBy("source").agg(F.sum("tokens").alias("tokens")))

    exponent = bisect_exponent(sources, target_entropy, max_epochs / budget_share)
    weights = _compute_weights(sources, exponent, budget_share)
    plans = _build_sampling_plans(sized, weights, block_tokens, seed)

    key = unique_column_name(documents, "source_key")
    plan = unique_column_name(documents, "plan")
    planned = Lookup.of(plans.toDF(key, plan)).join(
        documents.withColumn(key, xxhash64("source")), key
    )
    full_epochs = col(plan)["full_epochs"]
    blocks = col(plan)["blocks"]
    before_stop = array("block_order", draw) < array(
        col(plan)["stop_block"], col(plan)["stop_draw"]
    )
    drawn = (
        planned.withColumn("epoch", explode(sequence(lit(0), full_epochs)))
        .withColumn(
            "block_order", _block_sort_key(col(key), col("epoch"), draw, blocks, seed)
        )
        .filter((col("epoch") < full_epochs) | before_stop)
    )
    return Mixture(exponent, weights, drawn.drop(key, plan))


def bisect_exponent(
    sources: DataFrame, target_entropy: float, max_boost: float
) -> float:
    """The lowest exponent at which neither the entropy nor any source's weight over its share is too high.

    Both fall as the exponent rises. The table of sources, with their ``tokens``, stays on the executors.
    """
    count, total, smallest = sources.agg(
        F.count("*"), F.sum("tokens"), F.min("tokens")
    ).first()
    if count < 2:
        return 1.0
    shares = sources.select((col("tokens") / total).alias("share"))

    def is_too_flat(exponent: float, mass: float, log_mass: float) -> bool:
        entropy = (math.log(mass) - exponent * log_mass / mass) / math.log(count)
        return (
            min(entropy, 1) > target_entropy
            or (smallest / total) ** (exponent - 1) / mass > max_boost
        )

    low, high = 0.0, 1.0
    for _ in range(_BISECTION_PASSES):
        step = (high - low) / _SECTIONS_PER_PASS
        midpoints = [low + step * section for section in range(1, _SECTIONS_PER_PASS)]
        sums = (
            shares.withColumn("exponent", explode(lit(midpoints)))
            .groupBy("exponent")
            .agg(
                expr("sum(pow(share, exponent))"),
                expr("sum(pow(share, exponent) * ln(share))"),
            )
        )
        low = max(
            (row.exponent for row in sums.collect() if is_too_flat(*row)), default=low
        )
        high = low + step
    return high


def _compute_weights(
    sources: DataFrame, exponent: float, budget_share: float
) -> DataFrame:
    tempered = F.pow("tokens", lit(exponent))
    total, mass = sources.agg(F.sum("tokens"), F.sum(tempered)).first()
    weight = tempered / (mass or 1.0)
    return sources.withColumns(
        {
            "weight": weight,
            "budget": F.round(weight * budget_share * (total or 0)).cast("long"),
        }
    )


def _block_sort_key(
    source_key: Column, epoch: Column, draw: Column, blocks: Column, seed: int
) -> Column:
    """The sort key of a document's block in one epoch's permutation."""
    return xxhash64(lit(seed), source_key, epoch, pmod(draw, blocks))


def _build_sampling_plans(
    sized: DataFrame, weights: DataFrame, block_tokens: int, seed: int
) -> DataFrame:
    """``source_key, plan``: a source's blocks and full epochs, and the block and document at which it stops."""
    budgets = weights.selectExpr(
        "xxhash64(source) AS source_key",
        f"ceil(tokens / {block_tokens}) AS blocks",
        "int(budget div tokens) AS full_epochs",
        "budget % tokens AS rest",
    )
    last_order = _block_sort_key(
        *map(col, ("source_key", "full_epochs", "draw", "blocks")), seed
    )
    last_epoch = (
        Lookup.of(budgets)
        .join(sized.withColumn("source_key", xxhash64("source")), "source_key")
        .withColumn("stop_block", last_order)
    )

    # Totals run over all sources' blocks at once, so a large source is shared among tasks like any other.
    block = ["source_key", "stop_block"]
    blocks = last_epoch.groupBy(*block, "rest").agg(F.sum("tokens").alias("tokens"))
    totals = compute_running_totals(
        blocks.withColumn("end", col("tokens")), block, ["end"]
    )
    starts = totals.groupBy("source_key").agg(expr("min(end - tokens) AS source_start"))
    stop_blocks = (
        Lookup.of(starts)
        .join(totals, "source_key")
        .withColumn("room", expr("source_start + rest - (end - tokens)"))
        .filter("0 <= room AND room < tokens")
        .select(*block, "room")
    )

    # The window sees one block of each source.
    return (
        Lookup.of(stop_blocks)
        .join(last_epoch, block)
        .groupBy(*block, "blocks", "full_epochs", "room", "draw")
        .agg(F.sum("tokens").alias("tokens"))
        .withColumn(
            "end", F.sum("tokens").over(Window.partitionBy(*block).orderBy("draw"))
        )
        .filter("end - tokens <= room AND room < end")
        .select(
            "source_key",
            struct(
                "blocks", "full_epochs", "stop_block", col("draw").alias("stop_draw")
            ),
        )
    )
