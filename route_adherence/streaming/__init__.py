"""Structured Streaming jobs that incrementally update tables as files arrive.

Late rows are never dropped, and results are independent of arrival order and batch boundaries. State that
is small relative to the data, such as counters, lives in Spark's state store. State that would be as large
as the data lives in the target table, where each micro-batch reads only the date partitions it affects.
"""
