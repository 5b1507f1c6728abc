"""Text preprocessing for LLM training: filtering, deduplication, redaction and tokenization.

Operators take a DataFrame of documents with an integer `doc_id` and a string `text`. Those named
`with_...` return one row per input row, including duplicates, and preserve all other columns; an
existing column with the same name as an output column is replaced. Null text is treated as empty.
"""

import sys

from pyspark import cloudpickle

# Pickle these modules' NumPy code by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
