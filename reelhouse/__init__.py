"""Reelhouse: a Spark warehouse for recurring snapshots of video metadata."""

__version__ = "0.1.0"
