"""Structured Streaming and incremental versions of the batch jobs.

Every stream reads files with an explicit schema, writes with a checkpoint
under ``spark.checkpoint.dir`` and is restartable: Spark's offset log plus
idempotent or exactly-once sinks mean a restart neither skips nor repeats
input.  Jobs run with ``availableNow`` triggers, so they process what has
arrived and stop; scheduling them again picks up new files.
"""
