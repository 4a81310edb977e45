"""Text corpus preparation for language model training: filtering, deduplication, scoring, mixing and formatting.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle the NumPy kernels by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
