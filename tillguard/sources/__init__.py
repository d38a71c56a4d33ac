"""Readers for delivered files and source tables, and storage for warehouse tables."""
