"""Structured Streaming jobs that incrementally update stored tables as input files arrive.

Each job takes ``(spark, data_dir)``, processes any new input and returns its output table. When rerun
with the same ``out_dir``, it resumes from its checkpoint. If a trigger ``interval`` is given, it runs
continuously. The ``start_*`` functions start the same queries on any streaming DataFrame.
"""
