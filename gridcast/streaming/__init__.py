"""Structured Streaming jobs that keep daily tables current as reports and
prices arrive.

Every job follows one pattern. A micro-batch is first appended to a raw
store, in partitions that carry the batch id, so a replayed batch (after a
failure between the write and the checkpoint commit) overwrites its own
files instead of adding copies. The days the batch touched are then
recomputed from the raw store, never from running totals, and replace their
partitions of the output by dynamic partition overwrite. The result
therefore depends only on the set of rows received, not on how they were
cut into batches, and a restart resumes from the streaming checkpoint.
"""
