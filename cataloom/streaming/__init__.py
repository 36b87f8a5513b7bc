"""Structured Streaming jobs that incrementally update published tables.

The jobs follow a common pattern. Spark's state store holds the latest row per key, which handles
late and duplicate rows. Each micro-batch's updated rows are then committed atomically as table
patches. Rows may arrive arbitrarily late, so watermarks are opt-in.
"""
