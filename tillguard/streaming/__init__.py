"""Structured Streaming jobs that keep the warehouse and its alerts up to date.

Late data is always accepted, so there is no watermark to bound a state store. Streaming state is kept in
warehouse tables instead, where it is columnar, partitioned and also accessible to batch jobs.
"""
