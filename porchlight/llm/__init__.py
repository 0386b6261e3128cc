"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with an integer ``doc_id`` and a string ``text``. They
preserve all input rows and columns, except that output columns replace any of the same name.
:mod:`porchlight.llm.plans` applies them to stored tables. Nothing else in the library imports
this package.
"""
