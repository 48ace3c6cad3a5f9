"""Operators that turn a raw text corpus into training data for language models.

Each takes a DataFrame of documents with an integer ``doc_id`` and a ``text`` column, and processes
it without sampling or truncation. Unless documented otherwise, null text is treated as empty,
duplicate rows produce duplicate results, and empty input produces empty output. Other columns are
never read, regardless of name: they are either dropped or passed through unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle the functions that run inside tasks by value, so executors don't need feira installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
