"""Structured Streaming jobs over file sources.

Posts can arrive months late and must not be dropped, so no job sets a watermark. Each micro-batch
is a single table store commit, which gives exactly-once output across restarts.
"""
