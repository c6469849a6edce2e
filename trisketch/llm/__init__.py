"""Operators that prepare training text: deduplication, scoring, mixing, packing and placement.

Each module holds one operator. An operator takes a documents table (``doc_id``, ``text`` and,
where it needs them, ``source`` and ``lang``; further columns are carried or ignored as its
docstring says) and returns a DataFrame. The function of (spark, folder) at the end of a module
applies the operator to the table stored in that folder.
"""
