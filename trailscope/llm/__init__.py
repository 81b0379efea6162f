"""Operators that prepare text for training language models.

Each module holds one operator: functions of DataFrames with their parameters,
and a job ``(spark, root)`` that applies it to the tables under ``root``.
Nothing outside this package imports it.
"""
