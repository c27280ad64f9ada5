"""Batch jobs that modify a lake.

Each module first defines its jobs, which take a ``Lake`` and their input. These are followed by
``(spark, data_dir)`` entry points that run a job on a working copy of a data directory and return
what it wrote.
"""
