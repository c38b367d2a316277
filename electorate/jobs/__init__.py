"""Batch jobs that write outputs. Each is safe to restart after an interruption."""
