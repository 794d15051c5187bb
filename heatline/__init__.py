"""heatline: keyed sensor-event analytics on Spark.

Operators are plain ``DataFrame -> DataFrame`` functions that compose with
``df.transform``; keys, order, thresholds and window sizes are parameters.
Batch forms run as Catalyst plans; streaming forms run on Structured
Streaming with Spark's own state store and checkpoints.
"""

__all__ = ["session"]
