"""Structured Streaming: message codecs, windowed aggregates, joins, routing and idempotent sinks.

Every transform takes a DataFrame, so the same code runs on a stream and on a batch.
"""
