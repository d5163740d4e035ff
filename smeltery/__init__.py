"""Smeltery transforms raw sales files into bronze, silver and gold tables on Apache Spark."""

__version__ = "0.1.0"
