"""Operators that prepare text for training language models.

Documents are DataFrames with an integer `doc_id` column and a `text` column. Unless an operator documents otherwise,
null text is treated as empty, texts are never truncated, empty input produces empty output, and other columns are
ignored regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle the NumPy helpers by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
