"""Detection of credentials and private keys in text."""
