"""Data preparation, hyperparameter sweeps of small dense networks, and run analysis on Spark."""

__version__ = "0.1.0"
