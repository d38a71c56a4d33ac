"""Coded and documented variants of the four fraud rules, implemented as DataFrame transformations that return hits."""
