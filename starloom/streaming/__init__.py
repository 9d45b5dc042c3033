"""Incremental versions of the warehouse jobs, built on Structured Streaming.

These jobs accept arbitrarily late data, so a watermark cannot expire their state. State is kept in
Parquet tables instead of executor state stores, so it can exceed the cluster's memory and disk
capacity, be pruned by drop date, and be joined with the same skew handling as in batch jobs.
"""
