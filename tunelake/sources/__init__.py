"""Readers, writers, file listing and small-file compaction."""
