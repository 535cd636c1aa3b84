"""Operators that turn a raw text corpus into training data.

They take documents as a DataFrame with ``doc_id`` and ``text``, and share these conventions:

* Rows with a null id can't be reported and are ignored.
* Other columns are ignored, regardless of name, unless passed through with ``carry``.
* Texts are processed in full, regardless of length.
* Empty input produces an empty result with the usual schema.

Nothing else in the library imports this package.
"""
