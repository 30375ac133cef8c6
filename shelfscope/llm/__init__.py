"""Operators that prepare text for training language models.

Each module holds one operator on DataFrames and the job that applies it to a whole table.
Rules shared by all of them:

* A NULL text is an empty text, unless a docstring says otherwise.
* Rows that repeat both id and text are one document and get the same result.
* Inputs may carry any further columns; only the named ones are read.
* Intermediate tables go below ``spark.checkpoint.dir``, so a lost executor never loses them.
"""

import sys

from pyspark import cloudpickle

# Functions for Python workers travel with the task, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
