"""Compare approximate reports with exact values and evaluate models on held-out tickets."""

import math
from collections import Counter
from datetime import datetime

import numpy as np
import pytest

from opslake.operators import licenses, ticket_models
from opslake.plans import predictions, reports
from opslake.tables import TICKETS
from tests.helpers import assert_rows, at, to_multiset, run_duckdb_query, make_df

EARLY = at("2023-12-31 23:59:59")
LATE = at("2024-01-01")


def test_approx_license_reach_is_within_tolerance_for_every_group(spark, feeds):
    exact = {
        row[:3]: row[3]
        for row in to_multiset(run_duckdb_query(feeds, "exact_license_reach"))
    }
    estimated = {
        row[:3]: row[3]
        for row in to_multiset(reports.approx_license_reach(spark, feeds))
    }
    assert estimated == pytest.approx(exact, rel=0.05, abs=3)


def test_approx_license_reach_is_accurate_when_cardinality_exceeds_sketch_size(spark):
    assignments_df = spark.range(600_000).selectExpr(
        "string(id div 2) AS user_id", "string(id & 1) AS sku_id", "'d' AS department"
    )
    total_df = licenses.approx_license_reach(assignments_df).filter(
        "department IS NULL AND sku_id IS NULL"
    )
    assert total_df.first().approx_users == pytest.approx(300_000, rel=0.02)


def test_approx_percentile_rank_error_is_within_half_a_percent(spark, feeds):
    hours_by_group = {
        row[:2]: row[2]
        for row in to_multiset(run_duckdb_query(feeds, "sorted_resolution_hours"))
    }
    estimated = to_multiset(reports.approx_resolution_percentiles(spark, feeds))
    assert len(estimated) == len(hours_by_group)
    for priority, category, count, *estimates in estimated:
        hours = hours_by_group[priority, category]
        assert count == len(hours) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = max(math.floor((quantile - 0.005) * count), 1)
            max_rank = min(math.ceil((quantile + 0.005) * count), count)
            assert hours[min_rank - 1] <= estimate <= hours[max_rank - 1]


def test_category_model_outperforms_majority_class_baseline(spark, feeds):
    tickets = run_duckdb_query(feeds, "sync_tickets").to_pylist()
    train_label_counts = Counter(
        ticket["category"]
        for ticket in tickets
        if ticket["category"]
        and (ticket["created_time"] or datetime.max) < datetime(2024, 1, 1)
    )
    predictions_df = predictions.predict_ticket_category(spark, feeds)
    rows = predictions_df.collect()
    assert len(rows) == len(tickets) - train_label_counts.total()
    assert {row.predicted_category for row in rows} <= set(train_label_counts)

    held_out = [row for row in rows if row.category is not None]
    accuracy = np.mean([row.category == row.predicted_category for row in held_out])
    baseline_accuracy = np.mean(
        [row.category == train_label_counts.most_common(1)[0][0] for row in held_out]
    )
    assert accuracy >= baseline_accuracy + 0.2
    assert ticket_models.compute_category_accuracy(predictions_df) == pytest.approx(
        accuracy
    )


def test_breach_model_meets_auc_threshold_and_is_deterministic(spark, feeds):
    scores_df = predictions.predict_sla_breach(spark, feeds)
    rows = scores_df.collect()
    assert all(0 <= row.breach_probability <= 1 for row in rows)
    positive_scores, negative_scores = (
        np.array(
            [
                r.breach_probability
                for r in rows
                if r.finished and r.sla_violated == label
            ]
        )
        for label in (True, False)
    )
    auc = (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2
    assert auc >= 0.7
    assert ticket_models.compute_breach_auc(scores_df) == pytest.approx(auc, abs=0.005)
    assert Counter(predictions.predict_sla_breach(spark, feeds).collect()) == Counter(
        rows
    )


def test_models_return_default_predictions_without_training_data(spark):
    source = {
        TICKETS: make_df(spark, TICKETS, [{"ticket_id": 1, "created_time": LATE}])
    }
    predictions_df = predictions.predict_ticket_category(spark, source)
    assert_rows(predictions_df, "predicted_category", [(None,)])
    assert_rows(
        predictions.predict_sla_breach(spark, source), "breach_probability", [(0.5,)]
    )


def test_models_trained_on_one_ticket_handle_null_and_unseen_values(spark):
    resolved_fields = {"resolved_time": LATE, "sla_violated": True, "category": "Mail"}
    tickets = [
        {"ticket_id": 1, "created_time": EARLY, **resolved_fields},
        {
            "ticket_id": 2,
            "created_time": LATE,
            "subject": "unseen",
            "priority": "Unseen",
        },
        {"ticket_id": 3},
    ]
    source = {TICKETS: make_df(spark, TICKETS, tickets)}
    predictions_df = predictions.predict_ticket_category(spark, source)
    assert_rows(
        predictions_df, "ticket_id predicted_category", [(2, "Mail"), (3, "Mail")]
    )
    (scored_row,) = predictions.predict_sla_breach(spark, source).collect()
    assert scored_row.ticket_id == 2 and 0.5 < scored_row.breach_probability <= 1


def test_category_model_learns_rare_categories_and_terms(spark):
    filler_text = " ".join(f"common{i}" for i in range(40_000))
    examples = [(filler_text, "Filler")] * 2 + [
        (f"printer rare{n}", f"Own {n}") for n in range(700)
    ]
    tickets = [
        {"subject": subject, "category": category, "created_time": created_time}
        for created_time in (EARLY, LATE)
        for subject, category in examples
    ]
    predictions_df = ticket_models.predict_categories(
        make_df(spark, TICKETS, tickets), LATE
    )
    assert (
        predictions_df.count(),
        ticket_models.compute_category_accuracy(predictions_df),
    ) == (702, 1.0)
