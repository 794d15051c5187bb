"""Sinks: record shaping for queues, key-value hashes, search indexes and
relational upserts, plus the writers that deliver them.

Shaping is a DataFrame function checked in tests. Delivery goes through
``foreachBatch`` / ``foreachPartition`` with a client made by an injected
factory, so each executor opens one connection per partition and writes in
batches.
"""
