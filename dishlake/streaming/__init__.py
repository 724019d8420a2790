"""Structured Streaming jobs that keep the warehouse and live aggregates up to date.

Exports can restate rows that are months old, so these jobs never drop late-arriving data.
"""
