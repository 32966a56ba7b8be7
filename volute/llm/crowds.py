"""Exact candidate generation for the dense regions an LSH forest leaves unresolved, without enumerating all pairs.

Uses prefix and positional filtering (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection",
WWW 2008). Each set's shingles are sorted by ascending document frequency. The overlap of two sets is bounded by
the shorter suffix starting at their first shared shingle. This gives an upper bound on the size of a matching set,
stored as the posting's ``reach``. Documents that only quote the same passage have too short a suffix at that point
to meet the threshold, so they produce no postings.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from volute.operators.joins import skew_aware_join


def build_prefix_postings(shingle_sets: DataFrame, threshold_pct: int) -> DataFrame:
    """Return ``(shingle, doc_id, size, reach)`` for each shingle that could be the first a set shares with a match."""
    size = F.size("shingles").cast("long").alias("size")
    doc_shingles = shingle_sets.select(
        "doc_id", size, F.explode("shingles").alias("shingle")
    )
    doc_freqs = (
        doc_shingles.groupBy("shingle")
        .agg(F.count("*").alias("sets"))
        .filter(F.col("sets") > 1)
    )
    rarest_first = F.sort_array(F.collect_list(F.struct("sets", "shingle")))["shingle"]
    sorted_sets = (
        skew_aware_join(doc_shingles, doc_freqs, "shingle", "inner")
        .groupBy("doc_id", "size")
        .agg(rarest_first.alias("shared"))
    )

    min_overlap = F.ceil(F.col("size") * threshold_pct / 100)
    prefix = F.slice(
        "shared",
        1,
        F.greatest(F.size("shared") - min_overlap + 1, F.lit(0)).cast("int"),
    )
    postings = sorted_sets.withColumn("n", F.size("shared")).select(
        "*", F.posexplode(prefix).alias("at", "shingle")
    )
    max_match_size = F.floor(
        (F.col("n") - F.col("at")).cast("long") * (100 + threshold_pct) / threshold_pct
    ) - F.col("size")
    return postings.select("shingle", "doc_id", "size", max_match_size.alias("reach"))


def generate_hub_pairs(postings: DataFrame) -> DataFrame:
    """Pair each posting with its shingle's hub, the posting with the highest ``reach`` to ``size`` ratio.

    This links most near-duplicates to their original.
    """
    hub = F.max(
        F.struct(
            (F.col("reach") / F.col("size")).alias("room"), "doc_id", "size", "reach"
        )
    )
    hubs = postings.groupBy("shingle").agg(hub.alias("other"))
    pairs = skew_aware_join(postings, hubs, "shingle", "inner").filter(
        _passes_size_filter()
    )
    return pairs.select("doc_id", F.col("other.doc_id").alias("other_id"))


def generate_cross_component_pairs(postings: DataFrame) -> DataFrame:
    """Return all candidate pairs that could merge two connected components. Requires a ``component`` column.

    At least one side of such a pair is outside the shingle's most frequent component. Only those postings are
    used as probes, which avoids a self-join of a large component that is already connected.
    """
    component_stats = postings.groupBy("shingle", "component").agg(
        F.count("*").alias("n"), F.min("size").alias("smallest")
    )
    dominant_components = component_stats.groupBy("shingle").agg(
        F.max(F.struct("n", "component"))["component"].alias("leader"),
        F.min("smallest").alias("smallest"),
    )
    probes = skew_aware_join(postings, dominant_components, "shingle", "inner")
    probes = probes.filter(
        (F.col("component") != F.col("leader")) & (F.col("reach") >= F.col("smallest"))
    )
    probes = probes.select(
        "shingle", F.struct("doc_id", "size", "reach", "component").alias("other")
    )
    pairs = skew_aware_join(postings, probes, "shingle", "inner")
    pairs = pairs.filter(
        _passes_size_filter() & (F.col("component") != F.col("other.component"))
    )
    return pairs.select("doc_id", F.col("other.doc_id").alias("other_id"))


def _passes_size_filter() -> Column:
    return (F.col("size") <= F.col("other.reach")) & (
        F.col("other.size") <= F.col("reach")
    )
