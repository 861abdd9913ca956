"""End-to-end results built from the operators."""
