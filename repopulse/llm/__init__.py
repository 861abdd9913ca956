"""Text operators for preparing language-model training data.

Every operator takes a ``documents`` DataFrame with at least ``doc_id`` and
``text``; other columns are ignored, whatever their names. A null text counts
as an empty one. ``doc_id`` names a document; where an operator groups rows, a
row that repeats another in ``doc_id`` and ``text`` counts once.
"""
