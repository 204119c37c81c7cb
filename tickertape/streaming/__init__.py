"""Structured Streaming jobs over the topic and the landing folder.

Every job keeps a checkpoint and writes through `foreachBatch` into partitions keyed
by the micro-batch id with dynamic partition overwrite, so a micro-batch retried after
a failure replaces its own earlier output, and a restart on the same checkpoint neither
loses nor repeats messages.  No watermark is set: late snapshots are kept.
"""
