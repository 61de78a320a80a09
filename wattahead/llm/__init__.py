"""Operators that turn a text corpus into training data for language models.

Each takes a DataFrame with ``doc_id`` (bigint) and ``text``. Unless its docstring says otherwise:

- null text is treated as an empty string, and text is never truncated;
- rows with a null or duplicate ``doc_id`` are kept, and each duplicate row gets its own result;
- other columns are passed through unread, unless a result column of the same name replaces them;
- empty input produces an empty result with the usual schema.

Intermediate results are checkpointed to ``spark.checkpoint.dir``, so if an executor is lost, only
its running tasks need to be rerun.
"""
