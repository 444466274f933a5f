"""Reusable DataFrame operators that take any table and column names."""
