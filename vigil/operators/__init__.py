"""DataFrame-to-DataFrame operators, composed by the plans."""
