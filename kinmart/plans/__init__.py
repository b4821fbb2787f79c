"""Batch jobs. Each takes a session and a source of staging tables, and returns a DataFrame.

A ``*_sql`` module beside a job module states the same results as DuckDB SQL; the tests compare the two.
"""
