"""Readers and writers for raw tables, CSV lines, the lake and the warehouse."""
