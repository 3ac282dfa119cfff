"""DataFrame-to-DataFrame transformations, one family per module."""
