"""Text corpus preprocessing for language model training.

The operators take and return DataFrames. Nothing else in the library depends on them.
Their task code is pickled by value, so executors do not need this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
