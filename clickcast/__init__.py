"""Spark jobs for click and booking prediction in hotel search."""

__version__ = "0.1.0"
