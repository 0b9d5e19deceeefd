"""Operators that turn a raw corpus into training data for language models.

Nothing else in Tideline imports this package. Its task code is pickled by value with each job, so
executors need NumPy, PyArrow, ``regex`` and ``zstandard`` installed, but not Tideline.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
