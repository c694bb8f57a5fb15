"""Spark jobs that transform e-commerce tracking logs into a categorised activity table and analyse it."""

__version__ = "0.1.0"
