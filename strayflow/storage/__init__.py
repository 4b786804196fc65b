"""Crash-safe outputs on shared storage.

All outputs use the same commit protocol: write to a hidden path, then rename it to an unused name.
Readers never see partial output, and published data is never overwritten. Like Spark's streaming
checkpoints, this requires a file system with atomic rename and a single writer per output.
"""
