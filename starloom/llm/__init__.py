"""Operators that prepare a text corpus for training language models.

Operators read ``doc_id`` and ``text`` unless documented otherwise. Null text is treated as empty,
text is never truncated, and empty input produces empty output. Extra columns never affect results;
when they are passed through, an output column overwrites any input column of the same name.
"""
