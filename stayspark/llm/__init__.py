"""Text corpus preprocessing for LLM training. Nothing else in the library depends on this package.

Operators read the columns listed in their docstrings, usually ``doc_id`` and ``text``. They select
those columns first, so additional columns cannot cause name collisions. A word is a sequence of
characters delimited by ASCII whitespace.
"""
