"""Structured Streaming jobs that keep stored tables up to date as files arrive.

No job uses a watermark: results are independent of arrival order and batch boundaries, and late
data is never dropped. Every write is tagged with its micro-batch id, so replaying a batch after a
restart is idempotent.
"""
