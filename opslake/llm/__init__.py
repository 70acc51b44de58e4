"""Text corpus preprocessing for language model training.

Row-wise operators preserve the input columns and append their own, overwriting any input column
with the same name. All other operators return the ID column plus their output columns.
"""

import sys

from pyspark import cloudpickle

# Pickle the NumPy kernels by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
