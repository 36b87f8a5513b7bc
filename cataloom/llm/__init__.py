"""Operators that prepare documents, embeddings and conversations for training language models.

Nothing else in the library depends on this subpackage. Its operators share these conventions:

- Columns that an operator does not read are passed through or ignored, regardless of their names.
  An output column overwrites an input column of the same name.
- Empty input produces an empty result with the usual schema.
- Texts are never truncated. Invalid UTF-8 bytes are decoded as U+FFFD.
- Intermediate tables are written to `spark.checkpoint.dir`, so losing an executor only requires
  rerunning that executor's tasks.
"""
