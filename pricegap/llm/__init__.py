"""Operators that prepare text for training language models.

Each module holds one operator.  An operator takes a DataFrame of documents
(``doc_id``, ``text``, ``lang``, ``source``, ...) and keeps every input row
whole in a struct column named ``document`` where it returns rows, so extra
columns of the input never clash with the operator's own.  ``queries`` applies
each operator to the stored tables with production parameters.
"""
