"""Batch jobs, one package per subject.

In each package, ``queries`` holds ready-made runs that take a session and a data folder, and
``sql`` states their results a second time in plain DuckDB SQL, for the tests to compare with.
"""
