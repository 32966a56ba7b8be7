"""Compute one period of an earliest-deadline-first Pfair schedule, split into frames that run in parallel.

A frame depends only on the blocks pending at its start, which can be derived without simulating earlier frames.
No slot is idle, so the *backlog* after a slot is the number of released blocks minus the number of elapsed slots.
Whenever the backlog drops to ``n``, all but the ``n`` lowest-priority blocks have been scheduled. The result is
identical to assigning slots sequentially.

A task holds one frame (its slots plus one extra block per source), regardless of the period length.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Minimum frame size. With more sources than this, a frame has one slot per source.
FRAME_SLOTS = 1_024
_QUEUE_TYPE = "array<struct<deadline: long, key: string, turn: long>>"


def release(block: Column, share: Column, period: int) -> Column:
    return floor_div(_multiply_without_overflow(block, period), share)


def deadline(block: Column, share: Column, period: int) -> Column:
    return ceil_div(_multiply_without_overflow(block + 1, period), share)


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


def ceil_div(dividend: Column, divisor: Column | int) -> Column:
    return floor_div(dividend + divisor - 1, divisor)


def turns(sources: DataFrame, period: int, n_slots: int) -> DataFrame:
    """Return ``(key, turn, place)``, mapping each source's block indices to slots, for at least ``n_slots`` slots.

    ``sources`` has ``(key, share)``, with shares that sum to ``period``. The output is capped at one period.
    """
    frame_slots = max(FRAME_SLOTS, sources.count())
    n_frames = -(-min(n_slots, period) // frame_slots)
    blocks = _assign_blocks_to_frames(sources, period, frame_slots, n_frames)
    carryover = _compute_frame_backlog(blocks).select(
        F.col("frame") + 1, F.lit(0), F.explode("queue")
    )
    incoming = (
        blocks.filter("is_new")
        .select("frame", "ready", "block")
        .union(carryover)
        .filter(F.col("frame") < n_frames)
    )

    def enqueue(queue: Column, ready_slot: Column, arrivals: Column) -> Column:
        pending = F.slice(queue, ready_slot + 1, F.size(queue))
        return F.concat(
            F.slice(queue, 1, ready_slot), F.sort_array(F.concat(pending, arrivals))
        )

    scheduled = _fold_frame_queues(incoming, "ready", enqueue).select(
        "frame", F.posexplode(F.slice("queue", 1, frame_slots))
    )
    return scheduled.select(
        "col.key",
        "col.turn",
        (F.col("frame") * frame_slots + F.col("pos")).alias("place"),
    )


def _multiply_without_overflow(left: Column, right: Column | int) -> Column:
    """Multiply as decimals: both factors can reach the corpus size, overflowing a long at about three billion each."""
    return left.cast("decimal(19)") * right


def _assign_blocks_to_frames(
    sources: DataFrame, period: int, frame_slots: int, n_frames: int
) -> DataFrame:
    """Assign each block to every frame that could schedule it. ``ready`` is its first eligible slot in that frame."""
    n_partitions = min(
        n_frames, int(sources.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    frame = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_frames - 1))).alias(
        "frame"
    )
    share = F.col("share")
    block_index = F.col("turn")
    start = F.col("frame") * frame_slots
    end = F.least(start + frame_slots, F.lit(period))
    first_block = floor_div(_multiply_without_overflow(start, share), period)
    last_block = ceil_div(_multiply_without_overflow(end, share), period) - 1
    source_frames = sources.select("key", "share", frame).repartition(
        n_partitions, "frame"
    )
    return source_frames.withColumn(
        "turn", F.explode(F.sequence(first_block, last_block))
    ).select(
        "frame",
        start.alias("start"),
        end.alias("end"),
        F.struct(
            deadline(block_index, share, period).alias("deadline"), "key", "turn"
        ).alias("block"),
        F.greatest(release(block_index, share, period) - start, F.lit(0))
        .cast("int")
        .alias("ready"),
        (release(block_index, share, period) >= start).alias("is_new"),
        F.when(block_index == first_block, block_index).alias("due_earlier"),
    )


def _compute_frame_backlog(blocks: DataFrame) -> DataFrame:
    """Return ``(frame, queue)`` with the blocks that are released but still unscheduled at the end of each frame."""
    frame_window = Window.partitionBy("frame")
    reverse_window = frame_window.orderBy(F.desc("ready"))
    n_released = F.sum("due_earlier").over(frame_window) + F.count("*").over(
        frame_window.orderBy("ready")
    )
    next_release = F.col("start") + F.min("ready").over(
        reverse_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    # The backlog is lowest just before a release. "room" is the minimum backlog since the block's own release.
    backlogs = blocks.withColumn(
        "backlog", n_released - F.coalesce(next_release, "end")
    )
    backlogs = backlogs.withColumn("low", F.min("backlog").over(reverse_window)).filter(
        F.col("block.deadline") > F.col("end")
    )
    capacities = backlogs.withColumn(
        "room",
        F.min("low").over(Window.partitionBy("block").orderBy("frame")).cast("int"),
    )

    def keep_lowest_priority(
        queue: Column, capacity: Column, arrivals: Column
    ) -> Column:
        return F.slice(F.sort_array(F.concat(queue, arrivals), asc=False), 1, capacity)

    return _fold_frame_queues(capacities, "room", keep_lowest_priority)


def _fold_frame_queues(
    blocks: DataFrame, by: str, update: Callable[[Column, Column, Column], Column]
) -> DataFrame:
    """Build each frame's ``queue`` by folding ``update(queue, value, blocks)`` over ascending values of ``by``."""
    steps = blocks.groupBy("frame", by).agg(F.collect_list("block").alias("blocks"))
    frames = steps.groupBy("frame").agg(
        F.sort_array(F.collect_list(F.struct(by, "blocks"))).alias("steps")
    )
    queue = F.aggregate(
        "steps",
        F.array().cast(_QUEUE_TYPE),
        lambda acc, step: update(acc, step[by], step["blocks"]),
    )
    return frames.select("frame", queue.alias("queue"))
