"""Statistical models of the six core attributes.

Spark aggregates the catalogue into summary statistics and applies the fitted model to every row.
Only the linear algebra on those fixed-size statistics runs on the client.
"""
