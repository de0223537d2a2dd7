"""Corpus preparation for language model training: filtering, scoring, deduplication and mixing.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text``, and follow these rules:

- Except for filters, each input row produces one output row, including duplicate rows.
- Other columns pass through unless documented otherwise. Output columns overwrite those of the same name.
- Texts are never truncated. Null text is treated as empty. Empty input produces empty output.
- Rows with the same ``doc_id`` and ``text`` are one document and get the same result. Rows that share only
  the id are different documents. Where order matters, documents are ordered by ``doc_id``, nulls last.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
