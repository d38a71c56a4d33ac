"""Reusable DataFrame transformations. None of them collects all rows for a key in a single task."""
