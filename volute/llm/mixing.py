"""Mix sources to target weights with Pfair scheduling (Baruah, Cohen, Plaxton and Varvel, 1996).

A source of weight ``w`` is split into blocks. Block ``k`` (zero-based) is released at slot ``floor(k / w)`` and is due
before slot ``ceil((k + 1) / w)``. Each slot is assigned to the released block with the earliest deadline. After any
``t`` slots, every source has therefore contributed more than ``w * t - 1`` and fewer than ``w * t + 1`` blocks.

With integer shares, the schedule repeats with a period equal to their sum. Only one period is computed, and each
block's slot is derived from it arithmetically. Uses only built-in Spark SQL.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from volute.llm import pfair
from volute.llm.pfair import ceil_div, floor_div
from volute.llm.tables import broadcast_keys_if_small, create_literal_df, stored
from volute.operators.joins import skew_aware_join

_RANGES_PER_PARTITION = 8
_ID_AND_TEXT = ("doc_id", "text")


def build_fixed_shares(
    spark: SparkSession, shares: Mapping[str | None, int]
) -> DataFrame:
    """Build a DataFrame of target weights from integer shares such as ``{"web": 70, "books": 25, "code": 5}``."""
    rows = [{"source": source, "share": share} for source, share in shares.items()]
    return create_literal_df(spark, rows, "source string, share long")


def compute_tempered_shares(
    docs: DataFrame, temperature: float = 2.0
) -> tuple[DataFrame, int]:
    """Return shares that downsample larger-than-average sources, and the document count of the resulting mixture.

    A source that is ``r`` times the average size gets ``r ** (1 / temperature)`` times the average. Other sources are
    included in full, so no oversampling is needed. Each share is the number of documents to take from that source,
    so the mixture is exactly one period of the schedule.
    """
    source_counts = stored(
        docs.groupBy(F.col("source").cast("string").alias("source")).count(), "sources"
    )
    count = F.col("count")
    mean = source_counts.agg(F.avg("count")).first()[0] or 1
    tempered_count = F.least(count, F.floor(mean * (count / mean) ** (1 / temperature)))
    shares = source_counts.select(
        "source", F.when(count > mean, tempered_count).otherwise(count).alias("share")
    )
    return shares, shares.agg(F.sum("share")).first()[0] or 0


def build_schedule(
    docs: DataFrame,
    shares: DataFrame,
    n_slots: int | None = None,
    *,
    size: Column | None = None,
    block_size: int = 1,
    seed: int = 0,
    identity: Sequence[str] = _ID_AND_TEXT,
) -> DataFrame:
    """Return ``(doc_id, source, weight, block, release, deadline, slot, selected)`` for each row of ``docs``.

    ``docs`` has ``(doc_id, source, text)`` and ``shares`` has ``(source, share)``. Each source's documents are put
    in a pseudorandom order determined by ``seed``. A block contains the documents that start within the next
    ``block_size`` units of ``size`` (e.g. a token count); by default it is one document. The mixture is the
    ``selected`` rows ordered by ``slot``. It ends after ``n_slots`` if given, otherwise when any source is exhausted.
    A source exhausted before ``n_slots`` leaves its remaining slots empty.

    The order comes from a hash of the ``identity`` columns, which should uniquely identify each row. If ``doc_id``
    is unique, pass only that column to avoid reading the text.

    Null is a valid source. Sources without a positive share get no slots, and shares without documents are ignored.
    Multiple shares for a source are summed. Deadline ties are broken by source sort order. Null or negative sizes
    count as 0. Null, empty and long texts, null ids and duplicate rows are scheduled normally. Empty input returns
    an empty DataFrame.
    """
    sort_hash = F.xxhash64(F.lit(seed), *identity)
    scheduled = _assign_slots(
        docs, F.struct("doc_id", "source"), shares, n_slots, size, block_size, sort_hash
    )
    return scheduled.select(
        "row.*", "weight", "block", "release", "deadline", "slot", "selected"
    )


def mix_documents(
    docs: DataFrame,
    shares: DataFrame,
    n_slots: int | None = None,
    *,
    size: Column | None = None,
    block_size: int = 1,
    seed: int = 0,
    identity: Sequence[str] = _ID_AND_TEXT,
) -> DataFrame:
    """Return the rows selected by ``build_schedule``, with all input columns, ordered by slot."""
    scheduled = _assign_slots(
        docs,
        F.struct("*"),
        shares,
        n_slots,
        size,
        block_size,
        F.xxhash64(F.lit(seed), *identity),
    )
    return scheduled.filter("selected").orderBy("slot", "draw").select("row.*")


def _assign_slots(
    docs: DataFrame,
    payload: Column,
    shares: DataFrame,
    n_slots: int | None,
    size: Column | None,
    block_size: int,
    sort_hash: Column,
) -> DataFrame:
    units = F.lit(1) if size is None else F.greatest(size, F.lit(0))
    df = docs.select(
        payload.alias("row"),
        _source_join_key().alias("key"),
        sort_hash.alias("draw"),
        units.cast("long").alias("units"),
    )
    df, source_totals = _with_unit_offsets(df)
    block_counts = source_totals.select(
        "key", ceil_div(F.col("units"), block_size).alias("blocks")
    )
    target_shares = shares.groupBy(_source_join_key().alias("key")).agg(
        F.sum(F.col("share").cast("long")).alias("share")
    )
    sources = stored(
        target_shares.filter("share > 0").join(block_counts, "key"), "shares"
    )
    period = sources.agg(F.sum("share")).first()[0] or 1
    last_deadline = (
        sources.agg(
            F.max(pfair.deadline(F.col("blocks"), F.col("share"), period))
        ).first()[0]
        or 1
    )
    period_schedule = broadcast_keys_if_small(
        stored(pfair.turns(sources, period, last_deadline), "turns")
    )
    sources = broadcast_keys_if_small(sources)

    def with_slot(blocks: DataFrame) -> DataFrame:
        joined = blocks.withColumn("turn", F.col("block") % F.col("share")).join(
            period_schedule, ["key", "turn"], "left"
        )
        return joined.withColumn(
            "slot", floor_div(F.col("block"), F.col("share")) * period + F.col("place")
        )

    if n_slots is None:
        n_slots = (
            with_slot(sources.withColumnRenamed("blocks", "block"))
            .agg(F.min("slot"))
            .first()[0]
            or 0
        )
    blocks = df.withColumn("block", floor_div(F.col("before"), block_size)).join(
        sources, "key", "left"
    )
    return with_slot(blocks).withColumns(
        {
            "weight": F.coalesce(F.col("share") / period, F.lit(0.0)),
            "release": pfair.release(F.col("block"), F.col("share"), period),
            "deadline": pfair.deadline(F.col("block"), F.col("share"), period),
            "selected": F.coalesce(F.col("slot") < n_slots, F.lit(False)),
        }
    )


def _with_unit_offsets(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Add ``before``, the exclusive running sum of units per source in hash order, and also return source totals.

    Hashes are uniform, so equal-width hash ranges distribute even the largest source evenly across tasks.
    """
    n_ranges = _RANGES_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    df = df.withColumn("range", F.shiftright("draw", 64 - n_ranges.bit_length()))
    range_totals = stored(
        df.groupBy("key", "range").agg(F.sum("units").alias("units")), "ranges"
    )
    range_offsets = range_totals.select(
        "key",
        "range",
        _exclusive_running_sum(Window.partitionBy("key").orderBy("range")).alias(
            "offset"
        ),
    )
    offset_in_range = _exclusive_running_sum(
        Window.partitionBy("key", "range").orderBy("draw")
    )
    with_offsets = skew_aware_join(df, range_offsets, ["key", "range"]).withColumn(
        "before", F.col("offset") + offset_in_range
    )
    return with_offsets, range_totals.groupBy("key").agg(F.sum("units").alias("units"))


def _exclusive_running_sum(window: WindowSpec) -> Column:
    return F.sum("units").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    ) - F.col("units")


def _source_join_key() -> Column:
    """Encode ``source`` as a non-null join key."""
    return F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
