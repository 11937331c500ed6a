"""Operators that turn a raw text corpus into training data for language models.

Documents are rows with an integer ``doc_id`` and a ``text``. Every operator accepts empty tables, null or
very long texts, and extra columns. Operators that add columns overwrite input columns of the same name.
Cross-document operators drop rows with a null id, since their results could not reference those rows.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the third-party dependencies but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
