"""Batch jobs. Each takes its inputs and locations as arguments and is safe to rerun after an interruption."""
