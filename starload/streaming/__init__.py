"""Structured Streaming loads.

Each stream writes through ``foreachBatch`` into a warehouse table whose
folders are committed per micro-batch id, so a micro-batch replayed after a
restart is recognised and skipped. Spark's state holds what a stream has seen
of each key, and a micro-batch writes only the rows it changed. The result does
not depend on arrival order or on how the input was cut into batches.
"""
