"""DataFrame-to-DataFrame operators of the usage analytics engine."""
