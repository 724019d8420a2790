"""Mix sources to target weights by Sainte-Laguë apportionment, with built-in functions only.

1. Each source's target is its weighted share of the budget, capped at a maximum number of passes.
2. The budget is split into blocks of equal word count, allocated to the sources with the highest
   quotients ``target / 1, target / 3, target / 5, ...``. No source loses a block as the total
   grows, so allocating shard by shard gives each shard proportional integer quotas.
3. A source's documents are concatenated in a seeded random order, repeated for each pass, and split
   into blocks. The shards fill their quotas from these blocks in order.

The random order is range-partitioned into buckets (the ``lane`` column), so a skewed source is
spread over all tasks. Only tables with one row per source, or per source and shard, are ranked.
Passes include whole buckets, except for the boundary bucket where the last pass ends, so text is
shuffled for only one bucket per source.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    floor,
    get,
    greatest,
    lag,
    least,
    lit,
    octet_length,
    row_number,
    sequence,
    shiftright,
    struct,
    try_divide,
    try_mod,
    when,
    xxhash64,
)

from dishlake.llm.text import WORD_PATTERN, word_count
from dishlake.sources.scratch import ScratchFolder

BROADCAST_BYTES = 16 << 20
# Estimated size of one source's row in a broadcast table, excluding the source name.
_SOURCE_BYTES = 128


@dataclass(frozen=True)
class MixSettings:
    """Mix settings. ``budget`` scales the corpus word count; ``max_passes`` caps each source."""

    budget: float = 1.0
    max_passes: int = 3
    block_words: int = 64
    shards: int = 8
    seed: int = 0

    def __post_init__(self) -> None:
        if self.budget < 0 or min(self.max_passes, self.block_words, self.shards) < 1:
            raise ValueError(f"a mix needs positive settings, not {self}")


class MixPlan:
    """A planned mix. ``quotas`` holds the number of ``blocks`` per ``shard`` and ``source``."""

    def __init__(
        self,
        rows: DataFrame,
        buckets: DataFrame,
        draws: DataFrame,
        scratch: ScratchFolder,
    ):
        self._rows = rows
        self._lanes = buckets
        self._draws = draws
        self._scratch = scratch
        self._placed = _placed(rows, buckets)
        self.quotas = draws.select("shard", col("key")[0].alias("source"), "blocks")

    def usage(self) -> DataFrame:
        """Return each row's ``size`` and ``taken``, and its ``source_size`` and source ``target``."""
        return self._placed.select(
            "row.doc_id", "size", "source_size", "target", "taken", "row.source"
        )

    def documents(self, broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
        """Return each input row once per pass that samples at least half of its words.

        Each source's boundary bucket is broadcast, so rows in the other buckets are replicated or
        dropped without a shuffle. If the measured size of that table exceeds ``broadcast_bytes``,
        all rows are shuffled instead. Both strategies give the same result.
        """
        rounded_copies = F.round(try_divide("taken", "size"))
        end_offset = try_mod("draw_end", "source_size") - col("lane_start")
        name_bytes = coalesce(octet_length(col("key")[0]), lit(0))
        boundaries, metrics = self._scratch.keep_measured(
            self._lanes.filter((end_offset >= 0) & (end_offset < col("words"))),
            "last-lanes",
            bytes=F.sum(name_bytes + _SOURCE_BYTES),
        )
        if (metrics["bytes"] or 0) > broadcast_bytes:
            return _replicate_rows(self._placed, rounded_copies)
        per_source = boundaries.selectExpr(
            "key", "lane AS last", "draw_end DIV source_size AS passes"
        )
        full_df = self._rows.join(broadcast(per_source), "key").filter(
            "has_size AND lane != last"
        )
        copies = expr("passes + IF(lane < last, 1, 0)")
        boundary_df = _placed(self._rows, broadcast(boundaries))
        return _replicate_rows(full_df, copies).union(
            _replicate_rows(boundary_df, rounded_copies)
        )

    def pieces(self) -> DataFrame:
        """Return the exact mix as document slices: ``words`` from ``first_word``, per ``shard``."""
        passes = sequence(lit(0), expr("(taken - 1) DIV size"))
        copies = (
            self._placed.filter("taken > 0")
            .withColumn("pass", explode(passes))
            .withColumn("start", expr("start + pass * source_size"))
            .select("row.doc_id", "key", "pass", "start", "size", "stride")
        )
        draws = self._draws.filter("draw_end > draw_start")
        joined = _explode_range_bins(copies, "start", "start + size").join(
            _explode_range_bins(draws, "draw_start", "draw_end").drop("stride"),
            ["key", "stretch"],
        )
        overlap_start = greatest("start", "draw_start")
        overlap_words = least(expr("start + size"), "draw_end") - overlap_start
        starts_in_bin = expr("greatest(start, draw_start) DIV stride = stretch")
        return joined.filter(starts_in_bin & (overlap_words > 0)).select(
            "shard",
            "doc_id",
            "pass",
            (overlap_start - col("start")).alias("first_word"),
            overlap_words.alias("words"),
        )


def assign_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float] = (1, 2, 3)
) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to sources, in code point order, nulls last."""
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    weight = get(lit([float(value) for value in cycle]), source_index % len(cycle))
    return docs.select("source").distinct().withColumn("weight", weight)


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    scratch: ScratchFolder,
    settings: MixSettings = MixSettings(),
    size: Column | None = None,
) -> MixPlan:
    """Plan a mix of ``docs`` by ``source``, using each source's ``weight`` from ``weights``.

    ``size`` is a document's length in tokens and defaults to its word count. The same seed gives
    the same mix regardless of input partitioning.

    Null is treated as a regular source. Sources without a positive weight are excluded, and
    duplicate weight entries are summed. Null and empty texts have size 0 and are never sampled;
    long texts span multiple blocks. Each row is a separate document, even if its id is null or
    duplicated. Ties between quotients go to the source that sorts first. Empty input gives an
    empty mix.
    """
    has_size = (
        col("text").rlike(WORD_PATTERN) if size is None else size.cast("long") > 0
    )
    size = word_count("text") if size is None else greatest(size.cast("long"), lit(0))
    bucket_bits = (
        4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ).bit_length()
    rows = docs.select(
        struct("*").alias("row"),
        _null_safe_source_key(),
        size.alias("size"),
        has_size.alias("has_size"),
        xxhash64(lit(settings.seed), "doc_id").alias("lot"),
    ).withColumn("lane", shiftright("lot", 64 - bucket_bits))
    buckets = scratch.keep(
        rows.groupBy("key", "lane").agg(F.sum("size").alias("words")), "lanes"
    )
    draws = scratch.keep(
        _draws(_compute_source_targets(buckets, weights, settings), settings), "draws"
    )

    totals = draws.filter(col("shard") == settings.shards - 1)
    bucket_start = F.sum("words").over(Window.partitionBy("key").orderBy("lane")) - col(
        "words"
    )
    buckets = buckets.withColumn("lane_start", bucket_start).join(
        totals.select("key", "source_size", "target", "draw_end", "stride"), "key"
    )
    return MixPlan(rows, buckets, draws, scratch)


def _placed(rows: DataFrame, buckets: DataFrame) -> DataFrame:
    """Join rows to ``buckets``, adding their source offset (``start``) and words ``taken``."""
    by_bucket = Window.partitionBy("key", "lane").orderBy("lot", "row.doc_id", "size")
    cum_size = F.sum("size").over(
        by_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    taken = expr(
        "IF(size = 0, 0, size * (draw_end DIV source_size)"
        " + least(size, greatest(0, draw_end % source_size - start)))"
    )
    return (
        rows.join(buckets, ["key", "lane"])
        .withColumn("start", col("lane_start") + cum_size - col("size"))
        .withColumn("taken", taken)
    )


def _replicate_rows(rows: DataFrame, copies: Column) -> DataFrame:
    """Repeat each input ``row`` ``copies`` times. A null count drops the row."""
    replicas = explode(array_repeat(lit(0), copies.cast("int")))
    return rows.select("row", replicas).select("row.*")


def _null_safe_source_key() -> Column:
    """Wrap the source in an array to make a null-safe join key."""
    return array(col("source").cast("string")).alias("key")


def _compute_source_targets(
    buckets: DataFrame, weights: DataFrame, settings: MixSettings
) -> DataFrame:
    """Split the budget by weight, redistributing any excess over a source's cap (water-filling).

    Sources reach their caps in order of cap per unit weight. For each source, assuming all earlier
    ones are capped gives a candidate level, in words per unit weight, for the rest. The largest
    candidate is the correct level.
    """
    valid_df = weights.filter((col("weight") > 0) & (col("weight") < float("inf")))
    weights = valid_df.groupBy(_null_safe_source_key()).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = buckets.groupBy("key").agg(F.sum("words").alias("source_size"))
    weight = col("weight")
    global_window = Window.partitionBy()
    cap = when(weight > 0, col("source_size") * settings.max_passes).otherwise(0)
    by_cap_ratio = Window.orderBy(cap / weight, "key")
    budget = F.sum("source_size").over(global_window) * settings.budget
    remaining_budget = budget - F.sum(cap).over(by_cap_ratio) + cap
    remaining_weight = F.sum(weight).over(
        Window.orderBy((cap / weight).desc(), desc("key"))
    )
    target = least(cap.cast("double"), weight * F.max("level").over(global_window))
    return (
        sources.join(weights, "key", "left")
        .withColumn("level", remaining_budget / remaining_weight)
        .select("key", "source_size", target.alias("target"))
    )


def _apportion_blocks(targets: DataFrame, settings: MixSettings) -> DataFrame:
    """Compute ``seats``, the cumulative number of blocks allocated to each source at each shard.

    Rounding changes each of the ``n`` sources by at most half a block, so the final divisor would
    allocate ``house ± n / 2`` blocks before rounding. Quotients above that range always get a
    block and those below it never do, so only the few in between are generated and ranked.
    """
    global_window = Window.partitionBy()
    by_shard = Window.partitionBy("shard")
    total = F.sum("target").over(global_window)
    seat_bounds = (
        targets.withColumns(
            {
                "share": coalesce(try_divide("target", total), lit(0.0)),
                "all_blocks": F.round(total / settings.block_words).cast("long"),
                "slack": count("*").over(global_window) / 2,
            }
        )
        .withColumn("shard", explode(sequence(lit(0), lit(settings.shards - 1))))
        .withColumn("house", expr(f"all_blocks * (shard + 1) DIV {settings.shards}"))
        .withColumn("sure", expr("greatest(0, floor(share * (house - slack) - 0.5))"))
        .withColumn("open", col("house") - F.sum("sure").over(by_shard))
    )
    candidate_seats = expr("sequence(sure + 1, ceil(share * (house + slack) + 0.5))")
    quotient = col("target") / (2 * col("seat") - 1)
    rank = row_number().over(
        by_shard.orderBy(quotient.desc(), col("key")[0].asc_nulls_last())
    )
    return (
        seat_bounds.withColumn("seat", explode(candidate_seats))
        .withColumn("won", rank <= col("open"))
        .groupBy("key", "source_size", "target", "shard")
        .agg((F.max("sure") + count_if("won")).alias("seats"))
    )


def _draws(targets: DataFrame, settings: MixSettings) -> DataFrame:
    """Compute the block quota per shard and source, and the range of source words it covers."""
    by_source = Window.partitionBy("key")
    prev_seats = lag("seats", 1, 0).over(by_source.orderBy("shard"))

    def to_word_offset(blocks: Column) -> Column:
        return least(
            blocks * settings.block_words, col("source_size") * settings.max_passes
        )

    mean_quota = floor(F.max("seats").over(by_source) / settings.shards)
    return _apportion_blocks(targets, settings).withColumns(
        {
            "blocks": col("seats") - prev_seats,
            "draw_start": to_word_offset(prev_seats),
            "draw_end": to_word_offset(col("seats")),
            "stride": (mean_quota + 1) * settings.block_words,
        }
    )


def _explode_range_bins(intervals: DataFrame, start: str, end: str) -> DataFrame:
    """Emit one row per bin of ``stride`` words that an interval overlaps, for a range join."""
    bins = expr(f"sequence(({start}) DIV stride, ({end} - 1) DIV stride)")
    return intervals.withColumn("stretch", explode(bins))
