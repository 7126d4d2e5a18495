"""Persisted tables that are updated incrementally from the change feed.

Each table tracks the last change applied to each claim and whether it was a withdrawal. A stale
change therefore never overwrites or restores a claim, so applying the feed is idempotent and
batches may arrive out of order.
"""
