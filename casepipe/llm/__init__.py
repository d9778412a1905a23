"""Text corpus preparation for language model training: scoring, filtering, deduplication, archiving and tokenization.

Operators take DataFrames with `doc_id` and `text` columns. Unless documented otherwise:

- null text is treated as an empty string, and text is never truncated;
- `doc_id` may be null or duplicated, and each input row produces one output row;
- other columns are never read, so they cannot cause name collisions;
- empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
