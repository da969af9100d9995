"""DataFrame-to-DataFrame operators of the panel pipeline."""
