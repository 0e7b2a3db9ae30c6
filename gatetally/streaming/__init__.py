"""Structured Streaming jobs that update tables incrementally as messages, pages and scans land.

Sales and scans can arrive weeks late and must not be dropped, so a watermark cannot bound the state
store. The jobs keep their state in date-partitioned tables instead. Every micro-batch is either
idempotent or committed together with its batch ID, so restarts cause no data loss or duplicates.
"""
