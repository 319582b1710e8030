"""DataFrame-to-DataFrame transformations that create and update staged rows."""
