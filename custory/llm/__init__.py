"""Text preprocessing for language model training: filtering, deduplication, scoring, counting and packing.

Operators take a DataFrame of documents with an integer ``doc_id`` and a string ``text``. Both are nullable, and
duplicate rows are allowed. Other columns, regardless of name, never affect the result and pass through filters
unchanged. Rows with the same id and text are treated as the same document.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with task closures so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
