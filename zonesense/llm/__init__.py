"""Operators that turn a corpus of documents into training data for language models.

Input DataFrames have ``doc_id`` (bigint) and ``text`` columns. The following rules apply to every operator; see each
operator's docstring for additional ones.

- A word is a run of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
- Null text is treated as empty. Texts are never truncated, regardless of length.
- Ids may be null or non-unique. Rows with the same id and text are duplicates, and each one is counted.
- Other columns are never read. When they are passed through, an added column replaces any column of the same name.
- Empty input produces an empty result with the usual schema.

The rest of the library does not depend on this package.
"""
