"""Operators that turn a raw text corpus into training data for a language model.

All operators follow these conventions:

- A document is identified by its integer id and its text. Rows that match on both are the same document, and
  each receives that document's result. Null ids sort last, and ties on id are broken by a hash of the text.
- A word is a run of characters other than ASCII whitespace. A null text has no words.
- Extra input columns pass through. An output column overwrites an input column of the same name.
- Texts are processed whole, so task memory scales with the longest document.
- Intermediate tables are written to the shared checkpoint directory and every hash is seeded, so a task
  that is retried after executor loss produces the same rows.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
