"""Waiting for a streaming query that runs over everything available."""

from __future__ import annotations

from pyspark.sql.streaming import StreamingQuery


def run_available_now(query: StreamingQuery) -> StreamingQuery:
    """Wait for a query started with ``trigger(availableNow=True)`` to finish."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query
