"""Lazy query plans over the input tables, shared by the jobs."""
