"""Corpus preparation for language-model training: deduplication, filtering, extraction and tokenizing.

Every operator takes a DataFrame with ``doc_id`` and ``text`` (pages: ``page_id``, ``url``, ``html``),
reads only those columns and handles each row on its own: rows that repeat a ``doc_id`` are
separate documents with the same id, a null text counts as empty. Near-duplicate groups and shared lines are the exception:
there, rows of one ``doc_id`` count as one document.
"""
