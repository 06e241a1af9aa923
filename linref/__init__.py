"""linref: linear road-reference indexing on Spark.

Turns snapshots and change events of road objects into before/after deltas, folds the deltas
into the live intervals ("extents") that road systems and road sections cover along road links,
joins those intervals by overlap and keeps an index from road references such as ``EV6 S3D1`` to
the links they cover; in batch and incrementally with Structured Streaming.
"""

__version__ = "0.1.0"
