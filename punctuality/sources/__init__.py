"""Readers and writers: tables, raw export lines, archives, route lists, result files."""
