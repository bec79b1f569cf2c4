"""Exact ordering, selection and lookup operators that stay distributed under key skew."""
