"""Structured Streaming jobs over log files as they arrive.

Each job reads a folder where files land (Spark's file source tracks which
files it has processed in the query's checkpoint), keeps its state in the
state store under the same checkpoint, and writes to an exactly-once sink.
Run with an ``availableNow`` trigger, a job processes everything that has
landed and stops; started again with the same checkpoint it continues where
it stopped, without losing or repeating input.
"""
