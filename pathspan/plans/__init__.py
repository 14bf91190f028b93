"""Batch jobs and reports, with one package per domain.

In each package, the modules take and return DataFrames, ``queries`` runs them on a directory of
input tables with the standard parameters, and ``sql`` holds the equivalent reference SQL.
"""
