"""Hybrid search using reciprocal rank fusion (Cormack, Clarke and Buettcher, SIGIR 2009).

Keyword search matches part numbers and ids that embeddings represent poorly; semantic search matches paraphrases.
Fusing by rank avoids having to normalize their scores to a common scale.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from volute.operators.joins import skew_aware_join
from volute.operators.ranking import SCORE_SCALE, top_k_per_group
from volute.operators.sizes import checkpoint_for_join
from volute.search import keywords, meaning
from volute.search.index import WordIndex
from volute.sources.scratch import checkpoint

# Smoothing constant from the paper. It keeps a single top rank from outweighing two good ranks.
_RRF_K = 60
_HIT_KEY = ["request_id", "file_name"]


def search(
    index: WordIndex,
    vectors: DataFrame,
    requests: DataFrame,
    k: int = keywords.MAX_RESULTS,
) -> DataFrame:
    """Return the top ``k`` reports per request, with the same result as fusing both full rankings.

    A report ranked below ``60 + 2k`` in both rankings scores less than the top ``k`` of either, so it is not a
    candidate. Neither ranking needs a full sort: ranks beyond that depth are computed by counting.
    """
    depth = _RRF_K + 2 * k
    top_hits = {
        "word_position": keywords.search(index, requests, depth, filtered=True),
        "meaning_position": meaning.search(vectors, requests, depth),
    }
    all_scores = keywords.score_requests(
        index, requests, filtered=True
    ), meaning.scores(vectors, requests)
    keyword_ranks, semantic_ranks = (
        hits.select(*_HIT_KEY, F.col("position").alias(rank_col))
        for rank_col, hits in top_hits.items()
    )
    fused = candidates = checkpoint(
        keyword_ranks.join(semantic_ranks, _HIT_KEY, "full")
    )
    for rank_col, scores in zip(top_hits, all_scores):
        missing_ranks = _places(
            candidates.filter(F.col(rank_col).isNull()).select(*_HIT_KEY), scores
        )
        fused = (
            fused.join(missing_ranks, _HIT_KEY, "left")
            .withColumn(rank_col, F.coalesce(rank_col, "place"))
            .drop("place")
        )
    rrf_score = sum(
        F.coalesce(1 / (_RRF_K + F.col(rank_col)), F.lit(0.0)) for rank_col in top_hits
    )
    top_k = top_k_per_group(
        fused.withColumn("score", rrf_score),
        "request_id",
        keywords.relevance_order(),
        k,
    )
    return top_k.select("request_id", "position", "file_name", "score", *top_hits)


def _places(hits: DataFrame, scores: DataFrame) -> DataFrame:
    """Compute the rank (``place``) of each scored hit within its request."""
    sort_key = F.struct(
        (-F.rint(F.col("score") * SCORE_SCALE)).cast("long").alias("shortfall"),
        "file_name",
    )
    sort_keys = scores.select(*_HIT_KEY, sort_key.alias("standing"))
    thresholds = skew_aware_join(
        sort_keys, checkpoint_for_join(hits), _HIT_KEY, "left_semi"
    ).select("request_id", "standing")
    pairs = skew_aware_join(
        sort_keys,
        checkpoint_for_join(thresholds.toDF("request_id", "mark")),
        "request_id",
        "inner",
    )
    grouped_by_hit = pairs.filter(F.col("standing") <= F.col("mark")).groupBy(
        "request_id", "mark.file_name"
    )
    return grouped_by_hit.agg(F.count("*").alias("place"))
