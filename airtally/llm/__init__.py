"""Operators that prepare text corpora for training language models.

All operators follow three conventions. Null text is treated as empty. Every input row is processed,
including duplicates and rows with a null ``doc_id``. Input column names never conflict with an
operator: a ``with_*`` function overwrites its documented output columns and preserves all others.
"""
