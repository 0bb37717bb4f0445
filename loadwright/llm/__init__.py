"""Operators that turn a raw text corpus into training data for language models.

Operators take a DataFrame of documents with an integer `doc_id` and a `text` column. Extra columns
are never read, regardless of their names, and empty input produces empty output. Each operator
documents how it handles nulls and duplicate rows.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task, so executors need only its third-party libraries.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
