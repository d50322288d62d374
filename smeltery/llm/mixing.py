"""Mix sources to target weights using Sainte-Laguë apportionment of fixed-size blocks of words.

A source's candidate blocks get the quotients weight / 1, weight / 3, weight / 5 and so on. Blocks are allocated
in descending quotient order until the budget is exhausted, and fill the shards in that order. Each shard
therefore holds a whole number of blocks per source, roughly proportional to the weights. A source that reaches
its epoch limit has no more candidate blocks, so the others share the remaining budget. Documents are
assigned to blocks afterwards, using a seeded ordering within each source.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_max,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    floor,
    inline,
    least,
    lit,
    sequence,
    shiftright,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from smeltery.llm.expressions import words
from smeltery.operators.windows import SlicedWindow
from smeltery.sizing import get_shuffle_partitions
from smeltery.sources.scratch import materialize, materialize_measured

# The block size is reduced until the average source gets this many blocks, which keeps rounding error small.
BLOCKS_PER_SOURCE = 1000
# Candidate blocks are generated and ranked in chunks of about this size, to avoid skew from large sources.
BIDS_PER_RUN = 100_000
# Each source is split into this many hash slices per task, so the load is balanced even if one holds all the data.
SLICES_PER_TASK = 8


@dataclass(frozen=True)
class MixResult:
    """The result of :func:`mix_sources`."""

    quotas: DataFrame
    """One row per ``shard`` and ``source``, with the number of ``blocks``, the ``first_block`` and ``words``."""
    documents: DataFrame
    """Each input ``row`` with its ``size``, ``source_size``, ``target`` and the words ``taken`` across all epochs."""
    copies: DataFrame
    """Each sampled copy of a ``row``, with its 0-based ``epoch``, words ``taken`` and starting ``shard``."""

    def texts(self) -> DataFrame:
        """Return the mixed corpus: the input columns for every copy, plus ``shard``, ``epoch`` and ``taken``.

        The one text per source that extends past the source's last block is truncated at that boundary.
        """
        text = col("row.text")
        added_cols = ("shard", "epoch", "taken")
        truncated = array_join(
            F.slice(split(text, r"(?<=\S)(?=\s)"), 1, col("taken").cast("int")), ""
        )
        row = col("row").withField(
            "text", when(col("taken") < col("size"), truncated).otherwise(text)
        )
        return self.copies.select(
            row.dropFields(*added_cols).alias("row"), *added_cols
        ).select("row.*", *added_cols)


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 2048,
    shard_blocks: int = 4096,
    seed: int = 0,
    carried: Sequence[str] = ("*",),
) -> MixResult:
    """Mix ``docs`` (``doc_id``, ``text``, ``source``) according to ``weights`` (``source``, ``weight``).

    A document's size is its word count, split on ASCII whitespace. A ``budget_share`` fraction of the total
    size is allocated to sources by weight, capped at ``max_epochs`` times each source's size. Each source ends up
    within about one block of its target, and uses all its documents before repeating any. The result depends
    on the seed, but not on row order or partitioning.

    Null is treated as a regular source. Sources without a positive weight and null or empty texts are never
    sampled. Each row is a separate document, even if its id is null or duplicated. Quotient ties go to the source
    that sorts first. The ``carried`` columns may have any names; they are packed into ``row`` and shuffled once.
    """
    sort_key = xxhash64(lit(seed), "doc_id", "text")
    rows = docs.select(
        struct(*carried).alias("row"),
        _null_safe_source_key(),
        size(words(col("text"))).cast("long").alias("size"),
        sort_key.alias("order"),
        shiftright(
            sort_key,
            64
            - (
                SLICES_PER_TASK * get_shuffle_partitions(docs.sparkSession)
            ).bit_length(),
        ).alias("slice"),
    )
    slices = materialize(rows.groupBy("key", "slice").agg(F.sum("size").alias("size")))
    source_weights = (
        weights.filter("weight > 0")
        .groupBy(_null_safe_source_key())
        .agg(F.max("weight").cast("double").alias("weight"))
    )
    sources, totals = materialize_measured(
        slices.groupBy("key")
        .agg(F.sum("size").alias("source_size"))
        .join(source_weights, "key", "left")
        .fillna({"weight": 0}),
        words=coalesce(F.sum("source_size"), lit(0)),
        sources=count("*"),
    )
    sources = sources.withColumn(
        "cap", when(col("weight") > 0, max_epochs * col("source_size")).otherwise(0)
    )
    budget = budget_share * totals["words"]
    block_words = max(
        1, min(block_words, int(budget / max(totals["sources"], 1) / BLOCKS_PER_SOURCE))
    )
    words_per_weight = _solve_words_per_weight(sources, budget)
    quotas = materialize(
        _allocate_shard_quotas(
            sources, budget, words_per_weight, block_words, shard_blocks
        )
    )

    allocated_words = quotas.groupBy("key").agg(F.sum("words").alias("won"))
    targets = sources.join(allocated_words, "key", "left").select(
        "key",
        "source_size",
        least("cap", words_per_weight * col("weight")).alias("target"),
        coalesce("won", lit(0)).alias("won"),
    )
    slices = slices.withColumn(
        "slice_start", _exclusive_running_sum(["key"], "slice")
    ).join(targets, "key")

    def get_epoch_spans(start_col: str) -> Column:
        """Return a span per epoch in which the ``size`` words at source offset ``start_col`` overlap the allocation."""

        def build_span(epoch: Column) -> Column:
            position = col(start_col) + epoch * col("source_size")
            words_taken = least("size", col("won") - position)
            return struct(
                epoch.alias("epoch"),
                words_taken.alias("taken"),
                position.alias("position"),
            )

        return F.filter(
            transform(sequence(lit(0), lit(max_epochs - 1)), build_span),
            lambda span: span["taken"] > 0,
        )

    def compute_doc_offsets(selected_slices: DataFrame) -> DataFrame:
        joined = rows.join(selected_slices.drop("size"), ["key", "slice"])
        return joined.withColumn(
            "start",
            col("slice_start") + _exclusive_running_sum(["key", "slice"], "order"),
        )

    total_taken = aggregate(
        get_epoch_spans("start"),
        lit(0).cast("long"),
        lambda acc, span: acc + span["taken"],
    )
    shard_offsets = _compute_shard_offsets(
        slices.select("key", "slice", inline(get_epoch_spans("slice_start"))),
        quotas,
        block_words,
    )
    copies = compute_doc_offsets(slices.join(shard_offsets, ["key", "slice"])).select(
        "row", "size", "shards", inline(get_epoch_spans("start"))
    )
    shard = array_max(
        F.filter("shards", lambda offset: offset["position"] <= col("position"))
    )["shard"]
    return MixResult(
        quotas=quotas.select("shard", "key.source", "blocks", "first_block", "words"),
        documents=compute_doc_offsets(slices).select(
            "row", "size", "source_size", "target", total_taken.alias("taken")
        ),
        copies=copies.select("row", "size", "epoch", "taken", shard.alias("shard")),
    )


def _compute_shard_offsets(
    slice_spans: DataFrame, quotas: DataFrame, block_words: int
) -> DataFrame:
    """Return each slice's ``shards`` and their start offsets, so texts can be assigned a shard without a shuffle."""
    block_range = f"sequence(position DIV {block_words}, (position + taken - 1) DIV {block_words})"
    shard_start = f"struct(first_block * {block_words} AS position, shard) AS start"
    blocks = quotas.selectExpr(
        "key",
        shard_start,
        "explode(sequence(first_block, first_block + blocks - 1)) AS block",
    )
    slice_blocks = slice_spans.selectExpr(
        "key", "slice", f"explode({block_range}) AS block"
    ).join(blocks, ["key", "block"])
    return slice_blocks.groupBy("key", "slice").agg(
        collect_set("start").alias("shards")
    )


def _solve_words_per_weight(sources: DataFrame, budget: float) -> float:
    """Find the value at which ``least(cap, words_per_weight * weight)`` sums to the budget or all sources are capped.

    Uses water-filling: each iteration redistributes the excess from capped sources, so the value only increases.
    """
    words_per_weight = 0.0
    while True:
        is_capped = col("cap") <= words_per_weight * col("weight")
        capped_words, uncapped_weight = sources.agg(
            F.sum(when(is_capped, col("cap")).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        next_estimate = (
            (budget - capped_words) / uncapped_weight
            if uncapped_weight
            else words_per_weight
        )
        if next_estimate <= words_per_weight or math.isclose(
            next_estimate, words_per_weight, rel_tol=1e-13
        ):
            return words_per_weight
        words_per_weight = next_estimate


def _allocate_shard_quotas(
    sources: DataFrame,
    budget: float,
    words_per_weight: float,
    block_words: int,
    shard_blocks: int,
) -> DataFrame:
    """Rank candidate blocks by quotient, allocate them up to the budget, and count them per shard and source."""
    uncapped_weight = when(col("cap") > words_per_weight * col("weight"), col("weight"))
    n_sources, max_weight = sources.agg(count("*"), F.max(uncapped_weight)).first()
    # Rounding leaves less than one block per source to redistribute, so candidates far past the target can be pruned.
    max_sort_key = words_per_weight / block_words + (
        n_sources / max_weight if max_weight else 0.0
    )
    n_candidates = least(
        ceil(col("cap") / block_words), ceil(max_sort_key * col("weight"))
    )
    chunks = sources.withColumn("bids", n_candidates).filter("bids > 0")
    chunks = chunks.withColumn(
        "run", expr(f"explode(sequence(0, bids - 1, {BIDS_PER_RUN}))")
    )
    blocks = chunks.repartition(
        get_shuffle_partitions(sources.sparkSession), "key", "run"
    ).withColumn(
        "block", expr(f"explode(sequence(run, least(run + {BIDS_PER_RUN}, bids) - 1))")
    )
    sort_key = (col("block") + 0.5) / col("weight")
    candidates = blocks.select(
        "key",
        "block",
        struct(sort_key.alias("turn"), "key").alias("rank"),
        least(lit(block_words), col("cap") - col("block") * block_words).alias("words"),
    )
    chunk_scale = budget / (words_per_weight or 1.0) / BIDS_PER_RUN
    window = SlicedWindow([], "rank", floor(col("rank.turn") * chunk_scale))
    ranked = window.with_columns(
        candidates,
        seat=window.running_sum(lit(1)),
        spent=window.running_sum(col("words")),
    )
    return (
        ranked.filter(col("spent") - col("words") / 2 <= budget)
        .groupBy("key", floor((col("seat") - 1) / shard_blocks).alias("shard"))
        .agg(
            count("*").alias("blocks"),
            F.min("block").alias("first_block"),
            F.sum("words").alias("words"),
        )
    )


def _null_safe_source_key() -> Column:
    """Wrap ``source`` in a struct to form a null-safe join key."""
    return struct(col("source").cast("string").alias("source")).alias("key")


def _exclusive_running_sum(keys: list[str], order_col: str) -> Column:
    window = (
        Window.partitionBy(*keys)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum("size").over(window) - col("size")
