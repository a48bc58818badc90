"""Readers and writers for dump files, feature directories and tables."""
