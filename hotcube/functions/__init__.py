"""Column expressions: text parsing, binning, normal tails and ground distances."""
