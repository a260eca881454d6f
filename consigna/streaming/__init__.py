"""Structured Streaming jobs that keep stored tables current from landed files.

Both jobs use ``foreachBatch`` with idempotent sinks and keep their state in the target tables
rather than in a watermark: a correction can arrive weeks late and must still win (or lose, for an
older extract) by content, not by arrival time. A restart replays at most the last micro-batch,
which the sinks absorb.
"""
