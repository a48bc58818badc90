"""DataFrame-to-DataFrame transformations. None reads from or writes to a caller-supplied path."""
