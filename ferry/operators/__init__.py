"""Operators that read, write, list and move files as Spark jobs."""
