"""postpulse: a Spark-native engine for keyword-tracked social posts.

It filters and cleans posts, assigns them to topics by keyword, labels their
sentiment with a Naive Bayes classifier and a pluggable sentence scorer,
ranks trending hashtags over sliding windows, and writes the results to
relational tables and a JSON feed in a way that is safe to replay.

Every operator is a ``DataFrame -> DataFrame`` function, so the same code
serves stored tables and Structured Streaming micro-batches.
"""

__all__ = ["session", "schemas"]
