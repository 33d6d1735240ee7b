"""Load, version, model and analyse a seismic event catalogue with Spark."""

__version__ = "0.1.0"
