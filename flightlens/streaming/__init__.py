"""Structured Streaming jobs that incrementally update warehouse tables.

Late data is never dropped, so no watermark can be set and Spark's state store would grow without
bound. State is therefore kept in the tables themselves, as additive aggregates or date-partitioned
rows to which each micro-batch appends only its changes. Each batch is pre-aggregated before the
shuffle, and all of its changes are committed atomically with its batch ID.
"""
