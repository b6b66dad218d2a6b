"""Operators that prepare text for training language models.

Each module holds one operator with its own parameters; `queries` applies
them to whole tables.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors with the tasks, so it only
# has to be installed where the job is started.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
