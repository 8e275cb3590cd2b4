"""Text corpus preprocessing for language model training. Nothing else in the library depends on this package.

Document operators read ``doc_id`` and ``text``; some also read ``lang`` and ``source``. All are nullable, and each row
is treated as a separate document, even if it is a duplicate. A *word* is a run of characters other than ASCII
whitespace. Operators that add columns overwrite existing columns of the same name and preserve all others.
"""
