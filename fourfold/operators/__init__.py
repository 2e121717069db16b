"""DataFrame-to-DataFrame transformations. None of them reads input files or publishes output."""
