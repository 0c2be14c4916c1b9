"""Prepare a text corpus for training a language model: filter, deduplicate, score, shard and tokenise it.

The operators read documents with the columns ``doc_id`` and ``text``. Unless a docstring says otherwise:

- Null text is treated as empty. Words are delimited by ASCII whitespace.
- Rows with a null ``doc_id`` are dropped. Rows are deduplicated by ``doc_id``, keeping the maximum ``text``.
- Other columns are ignored regardless of their names, and empty input produces empty output.
- Each text is loaded in full, so a single document is the largest item that a task must hold in memory.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
