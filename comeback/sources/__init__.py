"""Readers and writers for event logs, text results, stored tables and databases."""
