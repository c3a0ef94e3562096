"""Training data preparation for language models: filtering, scoring, deduplication, formatting and mixing.

Document operators read ``doc_id``, ``text`` and any other columns listed in their docstrings. They
return ``doc_id`` and their own output columns, so extra input columns never cause name collisions.
Empty input produces an empty result, and null ids are passed through like any other id.
"""
