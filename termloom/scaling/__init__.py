"""Utilities for scaling jobs to large, skewed data: checkpointing, lookup joins and ranking."""
