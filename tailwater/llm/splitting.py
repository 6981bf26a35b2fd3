"""Allocate blocks from multiple sources to shards, with the same distribution as a global shuffle.

Each node of a binary tree holds a shard range and its block count per source. The counts are split
between the node's children by sampling from the multivariate hypergeometric distribution. This
keeps per-source and per-shard totals exact and lets nodes be processed independently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailwater.session import get_parallelism

# Sampling only considers values within MAX_STDDEVS * (stddev + 1) of the mean.
# The remaining tail probability is below double precision.
MAX_STDDEVS = 12
LEVELS_PER_STAGE = 6


def split_quotas(root: DataFrame, n_blocks: int, n_shards: int, seed: int) -> DataFrame:
    """Return the block ``count`` and starting rank ``first`` per ``shard`` and ``source_no``.

    ``root`` is a single row whose ``shares`` array holds ``source_no``, ``first`` and ``count`` for
    each source. The counts must sum to ``n_blocks``. Shard sizes differ by at most one block.
    """

    def block_offset(shard: Column) -> Column:
        return shard * (n_blocks // n_shards) + F.least(
            shard, F.lit(n_blocks % n_shards)
        )

    low = F.col("low")
    middle = F.expr("(low + high) DIV 2")
    high = F.col("high")
    n_total, n_left = (block_offset(end) - block_offset(low) for end in (high, middle))
    nodes = root.selectExpr("0L AS low", f"{n_shards}L AS high", "shares")
    for level in range(1, (n_shards - 1).bit_length() + 1):
        left_counts = _draw_counts(
            F.col("shares"), n_total, n_left, F.xxhash64(F.lit(seed), low, high)
        )
        children = F.transform(
            F.array(left_counts), lambda counts: _split_node(low, middle, high, counts)
        )
        nodes = nodes.select(F.inline(F.flatten(children))).where("low < high")
        if level % LEVELS_PER_STAGE == 0:
            nodes = nodes.repartition(get_parallelism(root.sparkSession), "low")
    return nodes.selectExpr("low AS shard", "inline(shares)").where("count > 0")


def sample_hypergeometric(
    total: Column, successes: Column, draws: Column, seed: Column
) -> Column:
    """Sample how many of the ``successes`` among ``total`` items appear in ``draws`` draws.

    Uses the Gumbel-max trick in a single pass, computing each value's log probability from the
    previous one. The result is deterministic for a given ``seed``.
    """
    success_rate = successes / F.greatest(total, F.lit(1))
    margin = MAX_STDDEVS * (1 + F.sqrt(draws * success_rate * (1 - success_rate)))
    lower = F.greatest(
        F.lit(0), draws + successes - total, F.floor(draws * success_rate - margin)
    )
    upper = F.least(draws, successes, F.ceil(draws * success_rate + margin))

    def make_state(log_odds: Column, best_score: Column, value: Column) -> Column:
        return F.struct(
            log_odds.alias("log_odds"), best_score.alias("best"), value.alias("value")
        )

    def update_state(acc: Column, value: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(seed, value), 12) + 0.5) / 2.0**52
        score = acc.log_odds - F.log(-F.log(uniform))
        ratio = (successes - value) / (value + 1) * (draws - value)
        ratio /= total - successes - draws + value + 1
        best_value = F.when(score > acc.best, value).otherwise(acc.value)
        return make_state(
            acc.log_odds + F.log(ratio), F.greatest(score, acc.best), best_value
        )

    initial_state = make_state(F.lit(0.0), F.lit(float("-inf")), F.lit(0).cast("long"))
    return F.aggregate(
        F.sequence(lower, upper), initial_state, update_state, lambda acc: acc.value
    )


def _draw_counts(shares: Column, total: Column, draws: Column, seed: Column) -> Column:
    """Sample each source's block count sequentially, conditioned on the previous sources' counts."""

    def make_state(total: Column, draws: Column, counts: Column) -> Column:
        return F.struct(
            total.alias("total"), draws.alias("drawn"), counts.alias("counts")
        )

    def sample_source(acc: Column, share: Column) -> Column:
        def update_state(count: Column) -> Column:
            counts = F.array_append(acc.counts, count)
            return make_state(acc.total - share["count"], acc.drawn - count, counts)

        source_seed = F.xxhash64(seed, share.source_no)
        count = sample_hypergeometric(acc.total, share["count"], acc.drawn, source_seed)
        # Wrap the sample in a single-element array so that it is evaluated only once.
        return F.transform(F.array(count), update_state)[0]

    initial_state = make_state(total, draws, F.array().cast("array<long>"))
    return F.aggregate(shares, initial_state, sample_source, lambda acc: acc.counts)


def _split_node(
    low: Column, middle: Column, high: Column, left_counts: Column
) -> Column:
    def make_node(low: Column, high: Column, share_fn) -> Column:
        shares = F.zip_with("shares", left_counts, share_fn)
        return F.struct(low.alias("low"), high.alias("high"), shares.alias("shares"))

    def make_right_share(share: Column, count: Column) -> Column:
        shifted = share.withField("first", share.first + count)
        return shifted.withField("count", share["count"] - count)

    return F.array(
        make_node(low, middle, lambda share, count: share.withField("count", count)),
        make_node(middle, high, make_right_share),
    )
