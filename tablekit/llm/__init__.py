"""Operators for preparing text corpora for language-model training: secret
scans, near-duplicate and substring removal, language and quality scores,
tokenising, packing, language-model scores, nearest vectors and fingerprints.

Every operator takes a DataFrame of documents (an id column and a text column,
``doc_id`` and ``text`` unless named otherwise) and returns a DataFrame; extra
columns are ignored, a null text counts as empty.
"""

import sys

from pyspark import cloudpickle

# Functions of this subpackage run in Python workers; ship them by value so
# workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
