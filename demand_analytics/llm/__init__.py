"""Operators that prepare text corpora for training language models.

Each module holds one operator; ``queries`` holds the registered entry points.
Row-wise operators are column functions, so any other columns of the table pass
through untouched. Operators over a whole corpus take a stored table (one that can
be read again with the same rows) and write what they reuse under
``spark.checkpoint.dir``.
"""

import sys

from pyspark import cloudpickle

# Functions that run in tasks travel with the job, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
