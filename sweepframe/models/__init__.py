"""Scoring and training dense networks over distributed tables.

Samples stay on the executors. The driver sends only weights and collects only aggregated sums.
"""
