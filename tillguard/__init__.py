"""Spark jobs for a bank's nightly warehouse load and card fraud report."""

__version__ = "0.1.0"
