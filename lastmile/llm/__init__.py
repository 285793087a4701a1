"""Operators that turn raw text and vectors into language-model training data.

Each module holds one operator and the query that runs it over a folder of tables. Functions
that run inside tasks are sent to the Python workers by value, so executors need the libraries
these modules import but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
