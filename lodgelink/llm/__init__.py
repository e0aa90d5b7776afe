"""Operators that prepare text and vector collections for training language models.

Each module holds one operator with a general interface over DataFrames;
``queries`` applies them to the tables ``documents``, ``embeddings`` and
``labels`` of one folder.
"""

import sys

from pyspark import cloudpickle

# Executors get these functions with each task and need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
