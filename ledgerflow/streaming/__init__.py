"""Streaming jobs over the change feeds and the request log.

Changes may arrive days late and must still be processed, so no job drops rows behind a watermark.
Job state is stored in tables, where it can be queried and does not consume executor memory.
"""
