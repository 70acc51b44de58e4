"""Models trained on past tickets to predict category from the subject, and SLA breach risk.

Both are naive Bayes classifiers. Training only aggregates counts, so it takes a fixed number of
passes regardless of ticket volume. The model is a table of any size with one row per observed
(term, label) pair, and scoring is a join against it that splits frequent terms to handle skew.
Log probabilities are stored as fixed-point integers so results do not depend on summation order.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opslake.functions.text import coalesce_empty
from opslake.functions.times import timestamp_literal
from opslake.operators import joins
from opslake.operators.frames import count_by, union_all
from opslake.session import reliable_checkpoint

# Features available as soon as a ticket is filed and routed.
BREACH_FEATURES = (
    "priority",
    "urgency",
    "impact",
    "category",
    "support_group",
    "site",
    "mode",
)

# Additive smoothing: the pseudocount added to every (term, label) count.
SMOOTHING = 0.1

_LOG_SCALE = 2**32


def predict_categories(tickets: DataFrame, train_before: datetime) -> DataFrame:
    """Train on categorized tickets created before ``train_before`` and classify all others."""
    tokens = F.array_remove(
        F.split(F.lower(coalesce_empty("subject")), r"[^\p{L}\p{N}]+"), ""
    )
    is_training = (F.col("created_time") < timestamp_literal(train_before)) & F.col(
        "category"
    ).isNotNull()
    examples = reliable_checkpoint(
        tickets.select(
            "ticket_id",
            F.col("category").alias("label"),
            F.array_sort(F.array_distinct(tokens)).alias("terms"),
            is_training.eqNullSafe(True).alias("known"),
        )
    )
    inference_df = examples.filter("NOT known")
    scores = _compute_naive_bayes_scores(
        examples.filter("known"), inference_df, all_labels=False
    )
    best_label = F.min_by("label", F.struct(-F.col("score"), "label"))
    predictions = joins.join_lookup(
        inference_df, "terms", joins.build_lookup(scores, "terms", best=best_label)
    )
    return reliable_checkpoint(predictions.select("ticket_id", "label", "best")).toDF(
        "ticket_id", "category", "predicted_category"
    )


def compute_category_accuracy(predictions: DataFrame) -> float | None:
    """Return the prediction accuracy on categorized tickets, or ``None`` if there are none."""
    is_correct = F.col("category") == F.col("predicted_category")
    return predictions.agg(F.avg(is_correct.cast("int"))).first()[0]


def predict_breaches(tickets: DataFrame, train_before: datetime) -> DataFrame:
    """Predict the SLA breach probability of tickets created at or after ``train_before``.

    The model is trained on earlier tickets that are resolved and have a known SLA outcome.
    """
    terms = [F.concat_ws("=", F.lit(name), name) for name in BREACH_FEATURES]
    has_outcome = F.col("resolved_time").isNotNull() & F.col("sla_violated").isNotNull()
    examples = reliable_checkpoint(
        tickets.select(
            "ticket_id",
            has_outcome.alias("finished"),
            "sla_violated",
            F.col("sla_violated").cast("string").alias("label"),
            F.array(*terms).alias("terms"),
            (F.col("created_time") < timestamp_literal(train_before)).alias("early"),
        )
    )
    inference_df = examples.filter("NOT early")
    scores = _compute_naive_bayes_scores(
        examples.filter("early AND finished"), inference_df, all_labels=True
    )
    breach_score, no_breach_score = (
        F.max(F.when(F.col("label") == label, F.col("score")))
        for label in ("true", "false")
    )
    posterior = 1 / (1 + F.exp((no_breach_score - breach_score) / _LOG_SCALE))
    single_class_fallback = breach_score.isNotNull().cast("int")
    risk_lookup = joins.build_lookup(
        scores, "terms", risk=F.coalesce(posterior, single_class_fallback)
    )
    breach_probability = F.coalesce("risk", F.lit(0.5)).alias("breach_probability")
    predictions = joins.join_lookup(inference_df, "terms", risk_lookup)
    return reliable_checkpoint(
        predictions.select("ticket_id", "finished", "sla_violated", breach_probability)
    )


def compute_breach_auc(predictions: DataFrame) -> float | None:
    """Return the ROC AUC on finished tickets, or ``None`` unless both classes are present."""
    labeled_df = predictions.filter("finished").select(
        F.col("breach_probability").alias("rawPrediction"),
        F.col("sla_violated").cast("double").alias("label"),
    )
    if not labeled_df.agg(F.min("label") < F.max("label")).first()[0]:
        return None
    return BinaryClassificationEvaluator().evaluate(labeled_df)


def _compute_naive_bayes_scores(
    train_df: DataFrame, inference_df: DataFrame, all_labels: bool
) -> DataFrame:
    """Compute a log ``score`` per ``label`` for each distinct ``terms`` set in ``inference_df``.

    A score is a base score, which depends only on the label and the number of in-vocabulary terms,
    plus a gain for each term seen with the label in training. Among labels with no gain, only the
    one with the highest base score can win, so the rest are pruned unless ``all_labels`` is set.
    """
    term_labels = train_df.select(F.explode("terms").alias("term"), "label")
    term_counts = reliable_checkpoint(count_by(term_labels, ["term", "label"], "uses"))
    vocab_size = max(term_counts.select("term").distinct().count(), 1)
    label_stats = train_df.groupBy("label").agg(
        _fixed_point_log(F.count("*") + 1).alias("prior"),
        _fixed_point_log(
            SMOOTHING / (F.sum(F.size("terms")) + SMOOTHING * vocab_size)
        ).alias("unseen"),
    )

    documents = inference_df.select(
        "terms", F.sha2(F.to_json("terms"), 256).alias("case")
    ).distinct()
    document_terms = documents.select("case", F.explode("terms").alias("term"))
    in_vocab_counts = count_by(
        joins.semi_join(document_terms, "term", term_counts, "term"), ["case"], "known"
    )
    documents = reliable_checkpoint(
        documents.join(in_vocab_counts, "case", "left").fillna(0, "known")
    )

    # The number of distinct term counts is bounded by the word count of the longest subject.
    distinct_counts = documents.agg(F.collect_set("known")).scalar()
    base_labels = label_stats.withColumn("numbers", distinct_counts).select(
        "*", F.explode("numbers").alias("known")
    )
    base_score = F.col("prior") + F.col("known") * F.col("unseen")
    if not all_labels:
        best_label = F.min_by("label", F.struct(-base_score, "label"))
        base_labels = base_labels.groupBy("known").agg(best_label.alias("label"))
    base_labels = base_labels.select(F.col("known").alias(joins.JOIN_KEY), "label")
    candidates = joins.join_lookup(documents, "known", base_labels).select(
        "case", "label"
    )

    matches = joins.join_lookup(
        document_terms,
        "term",
        term_counts.withColumnRenamed("term", joins.JOIN_KEY),
        "inner",
    )
    gain = F.sum(_fixed_point_log(F.coalesce("uses", F.lit(0)) / SMOOTHING + 1)).alias(
        "gain"
    )
    totals = union_all([matches, candidates]).groupBy("case", "label").agg(gain)
    totals = joins.join_lookup(
        totals, "label", label_stats.withColumnRenamed("label", joins.JOIN_KEY), "inner"
    )
    score = (base_score + F.col("gain")).alias("score")
    return totals.join(documents, "case").select("terms", "label", score)


def _fixed_point_log(value: Column) -> Column:
    return F.round(F.log(value) * _LOG_SCALE).cast("bigint")
