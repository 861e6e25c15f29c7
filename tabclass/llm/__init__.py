"""Text corpus preprocessing for language model training.

Every operator takes a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Unless
its docstring says otherwise:

* Null text is treated as an empty string, and long text is never truncated.
* A null ``doc_id`` is passed through like any other value.
* A document is identified by its (ID, text) pair. Rows that duplicate both get the same result, and
  rows that share only the ID are different documents.
* Extra columns are never read, so their names cannot collide with the operator's internal columns.
  Functions that filter or rewrite a DataFrame return exactly the input columns.
* Empty input produces an empty result with the usual schema.
* Offsets are zero-based and measured in code points, and a span's ``end`` is exclusive.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
