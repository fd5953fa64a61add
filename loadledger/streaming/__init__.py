"""Structured Streaming versions of the loads and reports.

Each job takes a streaming DataFrame and returns a `DataStreamWriter`. Configure it with a checkpoint and a trigger, or
pass it to `run_available_now`. Late rows must never be dropped, so watermarks can't be used to expire state. State is
therefore stored in partitioned tables rather than on the executors, and a micro-batch rewrites only the affected
partitions. Micro-batch writes are idempotent, which gives exactly-once results after a restart from the checkpoint.
"""
