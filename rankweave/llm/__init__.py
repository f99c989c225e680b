"""Text corpus preprocessing for language model training.

The operators take a DataFrame of documents with ``doc_id`` and ``text``; some also read ``lang``
and ``source``. Unless documented otherwise, every operator follows these rules:

- Null text is treated as an empty string. Each text is processed in full by a single task. Long
  texts are processed one at a time and need up to about 30 times their size in Python worker
  memory.
- Each input row produces one output row, so empty input produces empty output.
- Rows with the same ``doc_id`` and ``text`` are treated as one document and get the same result.
- Documents are ordered by ``doc_id``, nulls last, with ties broken by a hash of the text.
- Other columns, regardless of name, are ignored by reports and passed through unchanged by filters.
"""
