"""Detect licence statements with a trained paragraph classifier.

A multinomial logistic regression over word unigrams and bigrams predicts a paragraph's licence family, or ``unknown``.
It is trained on known notices, augmented with word dropout and background paragraphs from the corpus. A held-out set
is then used to calibrate the temperature and the bias of the ``unknown`` class. A prediction is confirmed if the
paragraph also contains most of the distinctive bigrams of one of that family's notices.

Uses only built-in Spark SQL and Spark ML. The model size depends on the notices, not on the corpus.
"""

from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from volute.llm.license_notices import HARD_NEGATIVES, LICENSE_NOTICES
from volute.llm.tables import (
    bounded_sample,
    nested_literal,
    create_literal_df,
    stored,
    select_doc_texts,
)
from volute.operators.projection import evaluate_once

UNKNOWN = "unknown"
BACKGROUND_PARAGRAPHS = 1_000

# Split on blank lines and on newlines that follow the end of a sentence. Other newlines are treated as line wrapping.
_PARAGRAPH_BREAK = r"\n(?:\s*\n|(?<=[.!?]\r?\n))"
# N-grams made up entirely of stop words are excluded from the vocabulary.
_STOP_WORDS = "0 a an and any are as at be by can for in is it los may no of or that the this to with you".split()
_VARIANTS, _FOLDS = 40, 4
_WORD_DROPOUT_PERCENT = 12


@dataclass(frozen=True)
class LicenseClassifier:
    """Paragraph classifier. ``weights`` has one row per n-gram, with a calibrated weight for each of ``classes``."""

    classes: list[str]
    weights: DataFrame
    intercepts: list[float]
    cue_words: list[str]
    templates: DataFrame

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        notices: Mapping[str, Sequence[str]] = LICENSE_NOTICES,
        background_paragraphs: int = BACKGROUND_PARAGRAPHS,
    ) -> "LicenseClassifier":
        """Train on ``notices``, with up to ``background_paragraphs`` negative examples hash-sampled from ``docs``.

        If ``docs`` is empty, the unknown class is trained on the synthetic hard negatives only.
        """
        spark = docs.sparkSession
        classes = [UNKNOWN, *notices]
        labelled_texts = enumerate([HARD_NEGATIVES, *notices.values()])
        rows = [
            {"label": label, "text": text}
            for label, texts in labelled_texts
            for text in texts
        ]
        tokenized = create_literal_df(spark, rows, "label int, text string").select(
            "label", _tokenize("text").alias("words")
        )
        positives = tokenized.filter("label > 0")
        labelled_bigrams = positives.select(
            "label", _extract_bigrams(F.col("words"))
        ).collect()
        ngrams = positives.select(
            F.explode(_extract_ngrams(F.col("words"))).alias("gram")
        ).distinct()
        vocabulary = sorted(
            row.gram for row in ngrams.collect() if {*row.gram.split()} - {*_STOP_WORDS}
        )

        vectorizer = CountVectorizerModel.from_vocabulary(
            vocabulary, "grams", "features", binary=True
        )
        examples = _build_training_examples(
            tokenized,
            _sample_background_paragraphs(
                docs,
                [bigrams for _, bigrams in labelled_bigrams],
                background_paragraphs,
            ),
        )
        examples = stored(
            vectorizer.transform(examples).select("label", "features", "held_out"),
            "notices",
        ).coalesce(1)
        model = LogisticRegression(
            family="multinomial", regParam=1e-3, standardization=False, maxIter=30
        )
        model = model.fit(examples.filter("NOT held_out"))
        holdout_predictions = model.transform(examples.filter("held_out"))
        logit_scale, unknown_bias = _fit_calibration(
            holdout_predictions.select(
                "label", vector_to_array("rawPrediction").alias("logits")
            )
        )

        coefficients = (model.coefficientMatrix.toArray() * logit_scale).T.tolist()
        rows = [
            {"gram": ngram, "weights": ngram_weights}
            for ngram, ngram_weights in zip(vocabulary, coefficients)
        ]
        intercepts = (model.interceptVector.toArray() * logit_scale).tolist()
        intercepts[0] += unknown_bias
        weights = create_literal_df(spark, rows, "gram string, weights array<double>")
        templates = create_literal_df(
            spark,
            _build_templates(labelled_bigrams),
            "label int, templates array<map<string, double>>",
        )
        return cls(
            classes,
            weights,
            intercepts,
            [ngram for ngram in vocabulary if " " not in ngram],
            templates,
        )

    def findings(
        self, docs: DataFrame, min_probability: float = 0.5, min_overlap: float = 0.6
    ) -> DataFrame:
        """Return ``(doc_id, paragraph, family, probability, overlap, confirmed)`` for each detected licence paragraph.

        The predicted family must reach ``min_probability``. Ties go to the earliest class, and ``unknown`` is first.
        ``overlap`` is the paragraph's highest coverage of any notice in that family; the finding is confirmed if it
        reaches ``min_overlap``. Paragraph indices are zero-based.
        """
        logits = self._logits(docs)
        label = (F.array_position("logits", F.array_max("logits")) - 1).cast("int")
        max_probability = F.exp(F.array_max("logits") - _log_sum_exp(F.col("logits")))
        predictions = evaluate_once(logits, label=label, probability=max_probability)
        predictions = predictions.filter(F.col("probability") >= min_probability).join(
            F.broadcast(self.templates), "label"
        )
        return evaluate_once(
            predictions,
            overlap=F.round(
                F.array_max(F.transform("templates", _template_coverage)), 9
            ),
        ).select(
            "doc_id",
            "paragraph",
            F.get(nested_literal(self.classes, "array<string>"), "label").alias(
                "family"
            ),
            F.round("probability", 9).alias("probability"),
            "overlap",
            (F.col("overlap") >= min_overlap).alias("confirmed"),
        )

    def scan(
        self, docs: DataFrame, min_probability: float = 0.5, min_overlap: float = 0.6
    ) -> DataFrame:
        """Scan ``(doc_id, text)`` rows and return ``(doc_id, family, families, findings)`` for each id.

        ``families`` lists the confirmed families, and ``family`` is the first one in the text, or ``unknown``. Null
        or empty texts have no findings, and long texts are not truncated. Rows are grouped by id, including null ids,
        and duplicate rows count once. Empty input returns an empty DataFrame.
        """
        findings = self.findings(docs, min_probability, min_overlap)
        sorted_findings = F.sort_array(
            F.collect_set(F.struct(*findings.columns[1:]))
        ).alias("findings")
        entries = findings.unionByName(docs.select("doc_id"), allowMissingColumns=True)
        by_id = entries.groupBy("doc_id").agg(sorted_findings)
        by_id = by_id.withColumn(
            "findings",
            F.filter("findings", lambda finding: finding["family"].isNotNull()),
        )
        confirmed = F.filter("findings", lambda finding: finding["confirmed"])["family"]
        return by_id.select(
            "doc_id",
            F.coalesce(F.get(confirmed, 0), F.lit(UNKNOWN)).alias("family"),
            F.sort_array(F.array_distinct(confirmed)).alias("families"),
            "findings",
        )

    def _logits(self, docs: DataFrame) -> DataFrame:
        """Compute each paragraph's logits and collect the bigrams it shares with any notice.

        Every feature contains a cue word, so paragraphs without one would score only the intercepts and stay unknown.
        """
        paragraphs = _split_paragraphs(docs).filter(
            F.exists("words", lambda word: word.isin(self.cue_words))
        )
        key_cols = ["doc_id", "paragraph", F.xxhash64("words").alias("wording")]
        ngrams = paragraphs.select(*key_cols, "words").select(
            "*", F.explode(_extract_ngrams(F.col("words"))).alias("gram")
        )
        notice_bigrams = self.templates.select(
            F.explode(F.flatten(F.transform("templates", F.map_keys))).alias("gram")
        )
        model = self.weights.join(notice_bigrams.distinct(), "gram", "full")
        feature = F.struct("gram", "weights")
        matched = (
            ngrams.drop("words")
            .join(F.broadcast(model), "gram")
            .groupBy("doc_id", "paragraph", "wording")
        )
        matched = matched.agg(F.sort_array(F.collect_set(feature)).alias("features"))
        logits = F.aggregate(
            F.array_compact("features.weights"),
            nested_literal(self.intercepts, "array<double>"),
            lambda acc, weights: F.zip_with(
                acc, weights, lambda total, weight: total + weight
            ),
        )
        return evaluate_once(matched, logits=logits, pairs=F.col("features.gram")).drop(
            "features"
        )


def _tokenize(text: str | Column) -> Column:
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def _mask_number(word: Column) -> Column:
    """Replace a numeric token with 0, since a licence's version does not affect its family."""
    return F.when(word.rlike(r"\A\d+\z"), "0").otherwise(word)


def _extract_bigrams(words: Column) -> Column:
    next_words = F.slice(words, 2, F.size(words))
    bigrams = F.zip_with(
        words,
        next_words,
        lambda word, next_word: F.concat(
            _mask_number(word), F.lit(" "), _mask_number(next_word)
        ),
    )
    return F.array_distinct(F.array_compact(bigrams))


def _extract_ngrams(words: Column) -> Column:
    return F.concat(
        F.array_distinct(F.transform(words, _mask_number)), _extract_bigrams(words)
    )


def _split_paragraphs(docs: DataFrame) -> DataFrame:
    paragraphs = select_doc_texts(docs).select(
        "doc_id",
        F.posexplode(F.split("text", _PARAGRAPH_BREAK)).alias("paragraph", "text"),
    )
    return evaluate_once(paragraphs, words=_tokenize("text")).drop("text")


def _build_templates(labelled_bigrams: Sequence[tuple[int, list[str]]]) -> list[dict]:
    """Build a map of normalised bigram weights for each notice, grouped by family.

    Bigrams shared by many families are down-weighted, so "licensed under the" cannot confirm a licence by itself.
    """
    family_counts = Counter(
        bigram
        for _, bigram in {
            (label, bigram) for label, bigrams in labelled_bigrams for bigram in bigrams
        }
    )
    templates = defaultdict(list)
    for label, bigrams in labelled_bigrams:
        total = sum(1 / family_counts[bigram] for bigram in bigrams)
        templates[label].append(
            {bigram: 1 / family_counts[bigram] / total for bigram in bigrams}
        )
    return [
        {"label": label, "templates": family_templates}
        for label, family_templates in templates.items()
    ]


def _template_coverage(template: Column) -> Column:
    matched = F.map_filter(
        template, lambda bigram, _: F.array_contains("pairs", bigram)
    )
    return F.aggregate(
        F.map_values(matched), F.lit(0.0), lambda acc, weight: acc + weight
    )


def _sample_background_paragraphs(
    docs: DataFrame, notice_bigrams: list[list[str]], limit: int
) -> DataFrame:
    """Sample zero-indexed ``(number, context)`` paragraphs, excluding any with at least half a notice's bigrams."""
    sample = _split_paragraphs(
        stored(
            bounded_sample(docs.select("doc_id", "text"), "doc_id", limit), "background"
        )
    )
    sample = sample.select("words").distinct().orderBy(F.xxhash64("words")).limit(limit)
    sample = evaluate_once(sample, pairs=_extract_bigrams(F.col("words")))
    matches_notice = F.exists(
        nested_literal(notice_bigrams, "array<array<string>>"),
        lambda bigrams: 2 * F.size(F.array_intersect(bigrams, "pairs"))
        >= F.size(bigrams),
    )
    row_index = F.row_number().over(Window.orderBy(F.xxhash64("words"))) - 1
    return stored(
        sample.filter(~matches_notice).select(
            row_index.alias("number"), F.col("words").alias("context")
        ),
        "background",
    )


def _build_training_examples(tokenized: DataFrame, background: DataFrame) -> DataFrame:
    """Build ``(label, grams, held_out)`` examples using word dropout, with background context in half the variants."""
    variants = tokenized.select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(_VARIANTS - 1))).alias("variant")
    )
    variant_hash = F.xxhash64("words", "variant")
    retained_words = F.filter(
        "words",
        lambda _, i: F.pmod(F.xxhash64(variant_hash, i), F.lit(100))
        >= _WORD_DROPOUT_PERCENT,
    )
    context_index = F.when(
        F.col("variant") % 2 == 1,
        F.pmod(variant_hash, F.lit(max(background.count(), 1))),
    )
    augmented = variants.withColumn("number", context_index).join(
        F.broadcast(background), "number", "left"
    )
    augmented = augmented.select(
        "label",
        F.concat(F.coalesce("context", F.array()), retained_words).alias("words"),
        F.floor(F.col("variant") / 2).alias("number"),
    )
    examples = augmented.union(background.select(F.lit(0), "context", "number"))
    held_out = (F.col("number") % _FOLDS == 0).alias("held_out")
    return examples.select(
        "label", _extract_ngrams(F.col("words")).alias("grams"), held_out
    )


def _fit_calibration(holdout_logits: DataFrame) -> tuple[float, float]:
    """Grid-search for the logit scale and unknown-class bias that minimise log loss."""
    grid = [
        {"sharpness": 1.25**scale_step, "doubt": bias_step / 2}
        for scale_step in range(-3, 5)
        for bias_step in range(-4, 5)
    ]
    trials = holdout_logits.select(
        "*",
        F.inline(nested_literal(grid, "array<struct<sharpness double, doubt double>>")),
    )
    adjusted_logits = F.transform(
        "logits",
        lambda x, i: x * F.col("sharpness") + (i == 0).cast("int") * F.col("doubt"),
    )
    trials = evaluate_once(trials, adjusted=adjusted_logits)
    loss = _log_sum_exp(F.col("adjusted")) - F.get("adjusted", "label")
    losses = trials.groupBy("sharpness", "doubt").agg(
        F.round(F.avg(loss), 9).alias("loss")
    )
    return min(losses.select("loss", "sharpness", "doubt").collect())[1:]


def _log_sum_exp(logits: Column) -> Column:
    def log_add_exp(acc: Column, logit: Column) -> Column:
        return F.greatest(acc, logit) + F.log1p(F.exp(-F.abs(acc - logit)))

    return F.aggregate(logits, F.lit(float("-inf")), log_add_exp)
