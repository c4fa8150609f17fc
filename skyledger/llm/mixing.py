"""Interleave sources so that every prefix of the training order has the target proportions.

This is proportionate-fair (Pfair) scheduling. Each source's documents are shuffled and split into
blocks. Zero-based block ``j`` of a source with weight ``w`` is released in slot ``floor(j / w)``
and due before slot ``ceil((j + 1) / w)``. Each slot is assigned to the released block with the
earliest deadline, which keeps each source less than one block away from its share at all times.

Block slots are computed from the source weights and sizes alone, then joined to the documents.
Any number of sources is supported, and each is scheduled with its exact weight.

A null, empty or long text counts as one document. Rows with equal or null ids are ordered by text.
Empty input returns no rows. Other columns pass through, unless an added column replaces them.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.deadlines import schedule_earliest_deadline_first
from skyledger.llm.expressions import create_parameter_df
from skyledger.llm.placement import broadcast_if_small, with_running_totals
from skyledger.operators.frames import require_columns
from skyledger.operators.skew import get_shuffle_partitions
from skyledger.sources.workspace import materialize

# The weight under this key is shared by all unlisted sources, including the null source.
OTHER_SOURCES = None

# A mapping, or a DataFrame with ``source`` and ``weight`` columns and one row per source.
Weights = Mapping[str | None, int] | DataFrame

# With a larger gap between blocks, the deadlines of a large source would overflow 64 bits.
_MAX_SLOT_GAP = 10**9
_BLOCK_BATCH_SIZE = 10_000
_LEAST_DOCS_PER_FILE = 10_000
# A lane is a scheduling queue. A named source's lane key is a prefix plus its name, so lanes sort
# by name and the catch-all lane sorts last.
_NO_LANE, _NAMED_LANE, _OTHERS_LANE = "", "0", "1"


def schedule_sources(
    docs: DataFrame, weights: Weights, block_size: int = 1, seed: int = 0
) -> DataFrame:
    """Add ``weight``, ``block``, ``release``, ``deadline`` and ``mix_position`` columns.

    Weights are integers, such as percentages, and a block contains ``block_size`` documents.
    Positions are contiguous and start at 0. The mix ends where a source first fails to fill its
    block; later documents have a null position, and documents from a source with no weight have
    null in all five columns. Duplicate rows count as separate documents. Deadline ties go to the
    source that sorts first.
    """
    scheduled, _ = _build_schedule(docs, weights, block_size, seed)
    schedule_columns = scheduled.columns[1:]
    passthrough_columns = [
        F.col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in schedule_columns
    ]
    return scheduled.select(*passthrough_columns, *schedule_columns)


def mix_sources(
    docs: DataFrame, weights: Weights, block_size: int = 1, seed: int = 0
) -> DataFrame:
    """Return the documents selected by :func:`schedule_sources`, unchanged and in mix order.

    Partitions cover equal-sized position ranges, so the same input always produces the same files.
    """
    scheduled, mix_length = _build_schedule(docs, weights, block_size, seed)
    docs_per_file = max(_LEAST_DOCS_PER_FILE, math.isqrt(mix_length))
    position = F.col("mix_position")
    return (
        scheduled.filter(position.isNotNull())
        .repartitionById(
            mix_length // docs_per_file + 1,
            _integer_divide(position, F.lit(docs_per_file)).cast("int"),
        )
        .sortWithinPartitions(position)
        .select("row.*")
    )


def compute_damped_weights(docs: DataFrame, exponent: float = 0.5) -> DataFrame:
    """Compute weights that downsample sources above the mean size and keep the rest in full.

    A source of ``k`` times the mean size is capped at ``k ** exponent`` times the mean. Returns one
    row per ``source``, including the null source, with its document quota as ``weight``.
    """
    require_columns(docs, "source")
    counts = materialize(
        docs.groupBy(F.col("source").cast("string").alias("source")).count()
    )
    mean_count = counts.select(F.avg("count")).first()[0] or 1
    quota = F.least(
        "count", F.ceil(mean_count * F.pow(F.col("count") / mean_count, exponent))
    )
    return counts.select("source", quota.alias("weight"))


def build_period_schedule(spark: SparkSession, shares: Sequence[int]) -> DataFrame:
    """Return each ``slot`` of one period with its assigned ``lane`` and block index (``turn``).

    A lane is an index into ``shares``. The schedule repeats every ``sum(shares)`` slots.
    """
    lanes = [
        dict(lane=lane, share=share, last=share - 1)
        for lane, share in enumerate(shares)
    ]
    lanes = create_parameter_df(spark, lanes, "lane long, share long, last long")
    slots = _assign_block_slots(lanes, sum(shares), sum(shares))
    return slots.select("slot", "lane", F.col("block").alias("turn"))


def _build_schedule(
    docs: DataFrame, weights: Weights, block_size: int, seed: int
) -> tuple[DataFrame, int]:
    """Return the documents as ``row`` structs with their schedule columns, and the mix length."""
    require_columns(docs, "doc_id", "source")
    if block_size < 1:
        raise ValueError("a block needs at least one document")
    lanes, period = _assign_lanes(docs.sparkSession, weights)
    block, share = F.col("block"), F.col("share")
    shares = lanes.filter(share > 0).select("lane", "share")
    docs_with_lane = (
        docs.select(
            F.struct("*").alias("row"), F.col("source").cast("string").alias("source")
        )
        .join(broadcast_if_small(lanes.drop("share")), "source", "left")
        .withColumn("lane", F.coalesce("lane", F.lit(_OTHERS_LANE)))
    )
    full_block_count = _integer_divide(F.coalesce("count", F.lit(0)), F.lit(block_size))
    lane_sizes = shares.join(
        docs_with_lane.groupBy("lane").count(), "lane", "left"
    ).withColumn("filled", full_block_count)
    slots, end_slot = _select_mix_blocks(materialize(lane_sizes), period)

    release, deadline = _scheduling_window(block, share, period)
    scheduled = (
        _with_random_rank(docs_with_lane, seed)
        .join(broadcast_if_small(shares), "lane", "left")
        .withColumn(
            "block",
            F.when(share > 0, _integer_divide(F.col("rank"), F.lit(block_size))),
        )
        .join(broadcast_if_small(slots), ["lane", "block"], "left")
        .select(
            "row",
            F.try_divide(share, F.lit(period)).alias("weight"),
            "block",
            release.alias("release"),
            deadline.alias("deadline"),
            (F.col("slot") * block_size + F.col("rank") % block_size).alias(
                "mix_position"
            ),
        )
    )
    return scheduled, end_slot * block_size


def _select_mix_blocks(lanes: DataFrame, period: int) -> tuple[DataFrame, int]:
    """Return the ``slot`` of each block in the mix, and the total number of blocks.

    ``filled`` is each lane's count of full blocks. The mix ends at the first slot whose lane has
    run out of full blocks. That slot precedes the deadline of every incomplete block, so blocks
    released after the earliest such deadline do not need to be scheduled.
    """
    share = F.col("share")
    full_block_count = F.col("filled")
    _, deadline = _scheduling_window(full_block_count, share, period)
    min_deadline, lane_count = lanes.select(
        F.coalesce(F.min(deadline), F.lit(0)), F.count("*")
    ).first()
    last_block = F.least(
        full_block_count,
        _integer_divide(_to_wide_decimal(share) * min_deadline, F.lit(period)),
    )
    lanes = lanes.select("lane", share, full_block_count, last_block.alias("last"))
    slots = materialize(_assign_block_slots(lanes, period, min_deadline + lane_count))
    end_slot = (
        slots.filter(F.col("block") == full_block_count)
        .select(F.min("slot"))
        .first()[0]
        or 0
    )
    return (
        slots.filter(F.col("slot") < end_slot).select("lane", "block", "slot"),
        end_slot,
    )


def _assign_block_slots(lanes: DataFrame, period: int, horizon: int) -> DataFrame:
    """Explode each lane into blocks 0 through ``last`` and assign each ``block`` a ``slot``."""
    first_block = F.col("first")
    last_block = F.col("last")
    release, deadline = _scheduling_window(F.col("block"), F.col("share"), period)
    blocks = (
        lanes.withColumn(
            "first",
            F.explode(F.sequence(F.lit(0), last_block, F.lit(_BLOCK_BATCH_SIZE))),
        )
        .repartition(get_shuffle_partitions(lanes), "lane", first_block)
        .withColumn("last", F.least(last_block, first_block + _BLOCK_BATCH_SIZE - 1))
        .withColumn("block", F.explode(F.sequence(first_block, last_block)))
        .withColumns({"release": release, "deadline": deadline})
    )
    return schedule_earliest_deadline_first(
        blocks.drop("first", "last", "share"), horizon
    )


def _scheduling_window(
    block: Column, share: Column, period: int
) -> tuple[Column, Column]:
    """Return a block's release slot (inclusive) and deadline slot (exclusive)."""
    scaled_block = _to_wide_decimal(block) * period
    return _integer_divide(scaled_block, share), _integer_divide(
        scaled_block + period + share - 1, share
    )


def _assign_lanes(spark: SparkSession, weights: Weights) -> tuple[DataFrame, int]:
    """Return a materialized table of ``source``, ``lane`` and ``share``, and the sum of shares."""
    if isinstance(weights, Mapping):
        weights = _build_weight_table(spark, weights)
    require_columns(weights, "source", "weight")
    source = F.col("source").cast("string")
    weight = F.col("weight")
    share = F.col("share")
    lane = F.coalesce(F.concat(F.lit(_NAMED_LANE), source), F.lit(_OTHERS_LANE))
    lanes = materialize(
        weights.select(
            source.alias("source"),
            F.when(weight > 0, lane).otherwise(_NO_LANE).alias("lane"),
            F.when(weight == F.abs(F.floor(weight)), weight.cast("long")).alias(
                "share"
            ),
        )
    )
    valid_source_count = F.count_distinct(F.when(share.isNotNull(), F.struct("source")))
    period, is_valid = lanes.select(
        F.sum(share), valid_source_count == F.count("*")
    ).first()
    if not is_valid:
        raise ValueError(
            "each source needs one weight, a whole number that is not negative"
        )
    return lanes, period or 0


def _build_weight_table(
    spark: SparkSession, weights: Mapping[str | None, int]
) -> DataFrame:
    """Validate the weights, divide them by their GCD, and return one row per source."""
    if any(not isinstance(weight, int) or weight < 0 for weight in weights.values()):
        raise ValueError("weights must be whole numbers that are not negative")
    total_weight = sum(weights.values())
    weight_gcd = math.gcd(*weights.values()) or 1
    if any(0 < weight * _MAX_SLOT_GAP < total_weight for weight in weights.values()):
        raise ValueError(
            f"a weight must be 0, or at least one part in {_MAX_SLOT_GAP:,}"
        )
    rows = [
        dict(source=name, weight=weight // weight_gcd)
        for name, weight in weights.items()
    ]
    return create_parameter_df(spark, rows, "source string, weight long")


def _with_random_rank(df: DataFrame, seed: int) -> DataFrame:
    """Add each row's zero-based ``rank`` within its lane, in seeded random order.

    Bucketing by the leading hash bits splits even the largest source into many buckets.
    """
    doc_hash = F.xxhash64(F.lit(seed), F.col("row.doc_id").cast("long"))
    tiebreakers = [F.col("row.text")] if "text" in df.select("row.*").columns else []
    bucket_bits = (4 * get_shuffle_partitions(df)).bit_length()
    bucketed = df.withColumn("bucket", F.shiftright(doc_hash, 64 - bucket_bits))
    ranked = with_running_totals(
        bucketed, ["lane"], [doc_hash, *tiebreakers], {"count": F.lit(1)}
    )
    return ranked.select("row", "lane", (F.col("count") - 1).alias("rank"))


def _to_wide_decimal(value: Column) -> Column:
    """Cast an integer to a decimal type in which multiplying two values cannot overflow."""
    return value.cast("decimal(19, 0)")


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)
