"""Text corpus preprocessing for language-model training.

The operators take and return DataFrames; :mod:`punchcard.llm.queries` applies each to a directory
of tables. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so this package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
