"""Structured Streaming jobs that incrementally update tables as files arrive.

Each job has two entry points. A ``*_writer`` function takes streams and returns a ``DataStreamWriter``
that can be started with any trigger. A ``stream_*`` function takes ``(spark, source_dir)``, processes
all available files and returns the output table; calling it again with the same ``target`` resumes
from the checkpoint. The checkpoint is stored under ``target``, and the two must be kept together.

Data can arrive weeks late and must never be dropped, so no job uses a watermark. To avoid unbounded
state, history is kept in the stored tables, and each batch reads only the affected partitions.
"""
