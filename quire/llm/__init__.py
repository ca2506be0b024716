"""Training-data operators: scans, deduplication, tokenizing and packing of documents.

Each module holds one operator on DataFrames and its method. `jobs` applies
them to a folder of tables. Python inside tasks works on whole Arrow batches.
"""

import sys

from pyspark import cloudpickle

# Ship this package's functions to Python workers by value, so executors need
# only the third-party libraries, not the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
