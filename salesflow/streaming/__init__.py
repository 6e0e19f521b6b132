"""Structured Streaming versions of the batch jobs, for logs that are still being appended to.

Each ``follow_`` function takes streaming DataFrames from any source and returns a writer that is
ready to be given a trigger and started. Results are independent of micro-batch boundaries, arrival
order, duplicates and restarts, and late data is never dropped.
"""
