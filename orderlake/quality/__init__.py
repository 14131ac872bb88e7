"""Data quality: gates that block a refresh, assertions on its output, and historical monitors."""
