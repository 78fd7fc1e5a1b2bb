"""Data products and stored jobs built from the operators."""
