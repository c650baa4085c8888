"""Continuous and incremental loads of raw transactions."""
