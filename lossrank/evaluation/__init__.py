"""Evaluation of scores, both as probabilities and as a ranking of accounts to contact."""
