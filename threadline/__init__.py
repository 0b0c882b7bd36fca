"""Spark jobs that turn a support-message export into conversation analytics.

The package cleans a flat export of customer and support-handle messages,
rebuilds reply chains into ordered conversations, scores sentiment, labels
intent, tags entities and rolls everything up into conversation, customer and
agent tables, customer segments, topics, retrieval hits and summaries.

Every operator is a function from DataFrames to DataFrames; rule tables
(lexicon, gazetteer) and models are arguments.
"""

__all__ = ["session", "schemas"]
