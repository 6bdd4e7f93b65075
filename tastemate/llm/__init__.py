"""Text corpus preparation for language-model training: filtering, deduplication, tokenization and sharding.

Operators take a DataFrame of documents with a ``text`` column and, where they compare documents, a ``doc_id``.
Unless documented otherwise, each operator:

* Returns one row per input row, including duplicates, and no rows for empty input.
* Preserves all input columns, whatever their names, including their nulls. An input column with the same name as
  an output column is overwritten.
* Treats null text as an empty string, and never truncates text.

Functions that run inside tasks are pickled by value, so this package need not be installed on executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
