"""The warehouse's datasets, built from the operators."""
