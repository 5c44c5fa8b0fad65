"""Structured Streaming jobs that process files incrementally as they arrive.

Each job starts and returns one or more streaming queries. When restarted with the same ``StreamConfig``, a job
resumes from its checkpoint. Its result does not depend on how the files were split into micro-batches.
"""
