"""Keyed tables kept by streaming jobs: per-batch change logs, quarantine and merged views."""
