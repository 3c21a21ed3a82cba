"""Shared utilities for running jobs at scale: checkpointing, skew handling, ranking and mergeable summaries."""
