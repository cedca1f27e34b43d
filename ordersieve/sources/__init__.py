"""Utilities for reading feeds and writing tables."""
