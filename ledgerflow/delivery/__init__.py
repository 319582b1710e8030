"""Delivery to the receiver: queueing, payload serialisation, posting and response parsing."""
