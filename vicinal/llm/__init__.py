"""Training data preparation for language models.

Text operators read the ``doc_id`` (integer) and ``text`` columns. Unless documented otherwise,
null text is treated as empty, null or duplicate ``doc_id`` values are passed through, each input
row produces its own result, other columns are ignored regardless of name, and empty input produces
empty output. The ``keep_*`` functions filter the input rows and preserve the schema.

No other part of the library depends on this subpackage.
"""
