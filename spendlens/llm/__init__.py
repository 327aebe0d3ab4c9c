"""Text corpus preprocessing for language model training.

Unless documented otherwise, operators take a DataFrame with `doc_id` (long) and `text` and ignore
all other columns, regardless of name. Operators that return documents pass those columns through.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
