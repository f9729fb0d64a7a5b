"""Readers and writers for tracker tables, XML page folders and the versioned workspace."""
