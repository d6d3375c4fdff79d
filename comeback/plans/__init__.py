"""Batch jobs that read input, apply operators, write the result and return the written data.

An interrupted job can safely be rerun with the same arguments.
"""
