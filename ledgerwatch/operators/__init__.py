"""DataFrame-to-DataFrame operators over the bank tables."""
