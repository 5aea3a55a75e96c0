"""Operators that turn raw text and web pages into training data for language models.

Inputs are DataFrames of documents (integer ``doc_id`` and ``text``) or pages (integer ``page_id``,
``url`` and ``html``). Reporting operators return only their own columns, so other input columns
can have any name. Filtering operators return the input columns unchanged.
"""

from tablewright.session import register_pickle_by_value

register_pickle_by_value()
