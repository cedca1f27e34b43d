"""Reusable DataFrame operations with no order-specific logic."""
