"""Readers and writers for inboxes, storage zones, tables and persisted pipeline state."""
