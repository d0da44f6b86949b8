"""Streaming and incremental maintenance of the current-record tables.

Registers arrive as files landed over time.  Structured Streaming reads them
with a declared schema; a streaming aggregation keeps the latest version of
each record in the fault-tolerant state store, and every micro-batch appends
the records it changed to the target table (one folder per batch, rewritten
whole if the batch is replayed after a failure).  Readers take the latest
row per key over the batch folders.
"""
