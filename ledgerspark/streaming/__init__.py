"""Incremental forms of the batch reports, on Structured Streaming.

Each stream writes through ``foreachBatch`` into tables that are appended
atomically per micro-batch and de-duplicated against what is already
there, so a restart from the checkpoint (which may replay the last batch)
neither loses nor repeats rows. The batch operators remain the source of
truth; every stream here equals its batch twin once all input has arrived.
"""
