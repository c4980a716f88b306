"""Readers and writers: stored tables, incoming line files and the topic log."""
