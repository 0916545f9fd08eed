"""Streaming jobs. Each takes streaming DataFrames and an output location, and returns a ``DataStreamWriter``.

The caller sets the checkpoint and trigger, for example with ``inbox.process_available``. No job sets a
watermark, because late data must never be dropped. State therefore grows with the number of distinct keys.
It is stored in Parquet tables or, with the recommended settings, in RocksDB, and never on the heap. All sinks
are idempotent, so replaying a batch after a restart has no effect.
"""
