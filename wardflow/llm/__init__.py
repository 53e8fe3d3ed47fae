"""Text corpus preparation for language model training: filtering, deduplication, layout and output files.

The operators take a DataFrame of documents with an integer ``doc_id`` and a string ``text``. Unless stated otherwise:

* Null text is treated as empty, and long text is never truncated.
* Ids should be unique, but rows with a null or duplicate id are processed normally. Null ids sort last.
* Extra columns are never read, regardless of their names. Reports drop them, and filters pass them through unchanged.
* Empty input produces empty output.

``jobs`` applies each operator to the tables in a data directory. Nothing outside this subpackage depends on it.
"""
