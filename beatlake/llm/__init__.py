"""Text corpus preprocessing for language-model training.

The operators take documents with an integer ``doc_id`` and a ``text``, or just a text column.
Unless an operator documents otherwise:

* Null text is treated as an empty string, and invalid UTF-8 is replaced with U+FFFD.
* Texts are never truncated.
* Every input row produces a result, including duplicates and rows with a null id.
* Other columns are not read, so their names cannot conflict. Empty input produces empty output.
"""
