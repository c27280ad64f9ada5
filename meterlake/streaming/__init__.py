"""Structured Streaming jobs that consume the topic of reading events.

Late events are never dropped, so there are no watermarks. Small running aggregates are kept in
Spark's state store. State that grows with meters and time, or that depends on event order for a hot
meter, is kept in the target table instead, where each micro-batch rewrites the affected partitions.
"""
