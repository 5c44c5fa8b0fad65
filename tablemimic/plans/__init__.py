"""Pipeline jobs. Each one reads stored tables, runs a single stage and writes the result.

Every job is idempotent: rerunning it after an interruption produces the same state as an uninterrupted run.
"""
