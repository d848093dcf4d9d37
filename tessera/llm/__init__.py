"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own interface and, at its end, the report that
applies it to a folder of tables.  Nothing else in the library imports this package.

Functions of this package travel to the executors by value: a cluster needs the libraries
they use (numpy, pyarrow, regex), but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
