"""Data model: table schemas and the rules that map accounting rows to staging."""
