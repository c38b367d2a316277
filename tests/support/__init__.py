"""Test data builders, pure-Python reference implementations, and assertion helpers."""
