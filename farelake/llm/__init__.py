"""Operators that turn a large text corpus into training data for language models.

Operators take a DataFrame with ``doc_id`` and ``text``; some also need ``source``. Unless otherwise
documented, they return every input row with result columns appended, replacing any input column of
the same name. No other column names are reserved. Empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
