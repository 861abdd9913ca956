"""Relational operators: cleaning, counting, ranking, de-duplication and analyses."""
