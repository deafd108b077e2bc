"""Structured Streaming jobs that keep tables current as landed files arrive.

Each job reads a landing folder as a file stream with a declared schema and
applies every micro-batch with ``foreachBatch`` to a table that is the
job's state. Every batch is applied idempotently (replaying a batch after a
failure changes nothing), and Spark's checkpoint records the files already
consumed, so a stop and restart neither loses nor double-counts a file.
"""
