"""Batch job orchestration: read, validate and write steps, and their behaviour on retry."""
