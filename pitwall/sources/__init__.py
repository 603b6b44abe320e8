"""Readers for delivered feed files, landed feed tables and stored tables."""
