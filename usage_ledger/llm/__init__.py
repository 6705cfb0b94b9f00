"""Operators that prepare text corpora for training language models.

Per-document operators return the input's other columns followed by their own output columns;
an output column replaces an input column of the same name. Each docstring describes how nulls,
duplicate rows, ties and empty tables are handled.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors need its dependencies installed but not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
