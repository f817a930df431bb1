"""Structured Streaming jobs over the message feed and the deliveries.

State is kept in `KeyedTable`s instead of Spark's state store. Each micro-batch reads only the day
partitions it needs and commits under its batch ID, which makes replays idempotent.
Messages are processed however late they arrive, and duplicates are ignored.
"""
