"""Models of default probability, loss given default and default timing."""
