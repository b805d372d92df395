"""Operators that turn a crawled corpus into training data for language models.

Documents are rows with a ``doc_id`` and a ``text``. Unless an operator documents otherwise:

* null text is treated as empty, and texts are never truncated;
* each input row produces its own result, so duplicate rows produce duplicate results;
* rows that share a doc_id count as one document wherever documents are counted or compared;
* other columns are ignored regardless of their names, and the ``drop_*`` functions pass them
  through unchanged;
* empty input produces an empty result with the usual schema.

Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
