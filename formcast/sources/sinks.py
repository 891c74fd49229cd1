"""Forecast response documents, one JSON object per request, written as JSON files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from formcast.plans.forecast_jobs import answer_requests


def forecast_document(spark: SparkSession, root: str, trials: int = 50_000, out: str | None = None) -> DataFrame:
    """Answer every stored request and write the response documents as JSON under ``out``;
    returns request_id and document as read back from the written files."""
    return answer_requests(spark, root, trials, out)[1]
