"""Cleaning, scoring and packing of text corpora for language-model training.

The operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Unless
documented otherwise, they handle edge cases as follows:

* Null text is treated as empty, and text is never truncated.
* Null ids, duplicate ids and duplicate rows are allowed.
* Empty input produces empty output.
* An output column overwrites any input column of the same name. All other columns pass through
  unchanged, regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
