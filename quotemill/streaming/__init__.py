"""Structured Streaming jobs for the landing folder and the live intraday feed.

These jobs accept arbitrarily late data, so a watermark could never evict rows from Spark's state
store. State is kept in tables instead, either one row per ticker or partitioned by time, and each
micro-batch reads only the state it affects. Micro-batch processing is idempotent, which together
with the stream's checkpoint makes every job safe to stop and restart.
"""
