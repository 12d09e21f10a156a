"""Text corpus preparation for model training: filtering, deduplication, search, archiving, mixing and sharding.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Operators that return documents pass all other
columns through; an output column overwrites any input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle the NumPy kernels by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
