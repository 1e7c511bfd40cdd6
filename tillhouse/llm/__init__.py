"""Operators that prepare a text corpus for training language models.

Every operator takes a DataFrame with an integer ``doc_id`` and a ``text`` column, and handles edge cases the same way:

- Null text is treated as empty. Texts are never truncated.
- A null id sorts after all other ids. Its row is processed normally.
- Rows with the same id are distinguished by their text and tie in the ordering.
- Rows with the same id and text get the same result.
- Other columns are ignored regardless of name, and operators that filter documents pass them through unchanged.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
