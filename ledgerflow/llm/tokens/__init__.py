"""Token counting, encoding and decoding."""
