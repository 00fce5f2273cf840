"""Preparing text corpora for language-model training.

Each module holds one operator over a table of documents ``(doc_id, text, ...)``;
``queries`` applies them to a folder of tables.  Operators read only the columns
they name, so further columns of any name pass by or stay out of the way.
"""
