"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with an integer `doc_id` and a string `text`. Unless
documented otherwise, they follow these rules:

- Texts are never truncated. Null text is treated as an empty string.
- Each input row gets its own result. Duplicate rows and duplicate or null IDs are allowed.
- Other columns pass through unchanged, unless overwritten by an output column of the same name.
  Filtering operators return exactly the input columns.
- Empty input produces empty output.

Nothing else in the library depends on this package.
"""
