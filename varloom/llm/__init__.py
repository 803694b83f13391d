"""Text corpus preprocessing for language model training: scoring, filtering, deduplication and packing.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Operators read only the columns they reference, so
extra columns may have any name. Null text is treated as empty. Each text is processed in one piece, so a task needs
memory of several tens of times the text's size. Nothing else in ``varloom`` depends on this subpackage.
"""
