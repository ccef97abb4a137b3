"""Operators that prepare training data for language models. Nothing else in the library depends on them.

They read only their documented columns and ignore all others, regardless of name. Row-wise models (language, secrets,
tokenizer, URL rules) are column functions; operators that work across rows take and return DataFrames.

Executor-side code is pickled by value, so executors need NumPy, pandas, Arrow and the tokenizer libraries
(``tokenizers``, ``tiktoken``, ``sentencepiece``), but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
