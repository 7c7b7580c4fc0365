"""Structured Streaming jobs over the reading and search feeds.

Each stream runs ``foreachBatch`` into a stored table, where every micro-batch
has a folder of its own and old ones are merged.  When Spark replays the last
micro-batch after a stop, the table ends up exactly as if it had run once.  Progress is
kept in a checkpoint folder under the store root, so a rerun resumes where
the last one stopped.
"""
