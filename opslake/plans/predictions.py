"""Predictions for the current month's tickets, using models trained on earlier tickets."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from opslake.functions.times import start_of_day
from opslake.operators import ticket_models
from opslake.options import DEFAULT_AS_OF
from opslake.plans.estate import Estate, Source
from opslake.tables import TICKETS

log = logging.getLogger(__name__)


def predict_ticket_category(
    spark: SparkSession, source: Source, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Predict a category for new and uncategorised tickets and log the holdout accuracy."""
    tickets = Estate(spark, source)[TICKETS]
    predictions = ticket_models.predict_categories(
        tickets, start_of_day(as_of).replace(day=1)
    )
    log.info(
        "accuracy on held-out tickets: %s",
        ticket_models.compute_category_accuracy(predictions),
    )
    return predictions


def predict_sla_breach(
    spark: SparkSession, source: Source, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Score the SLA breach risk of new tickets and log the holdout ROC AUC."""
    tickets = Estate(spark, source)[TICKETS]
    scores = ticket_models.predict_breaches(tickets, start_of_day(as_of).replace(day=1))
    log.info(
        "area under ROC on held-out tickets: %s",
        ticket_models.compute_breach_auc(scores),
    )
    return scores
