"""Transformations from source tables to warehouse tables: cleaning, dimensions and facts.

Functions that take ``tables`` operate on any set of DataFrames. Those that take ``spark`` and
``data_dir`` are per-table entry points that read from a directory of raw or staged source data.
"""
