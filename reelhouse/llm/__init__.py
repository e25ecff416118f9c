"""Operators that turn a corpus of documents into training data for language models.

A corpus is a DataFrame with an integer `doc_id` and a string `text`; the quality rules also read
`lang` and `source`. `chat` and `prefix_trie` take the turns of `conversations` instead. Unless
documented otherwise:

- null text is treated as empty, and text is never truncated;
- every row is a document, including duplicate rows and rows with null or non-unique ids;
- empty input produces an empty result with the usual schema;
- other columns are never read, regardless of name. Filters and rewrites pass them through.

Intermediate results are stored as tables in `spark.checkpoint.dir`, so jobs tolerate executor loss.
See README.md in this directory for an overview.
"""
