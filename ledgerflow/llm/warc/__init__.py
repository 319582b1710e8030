"""Write WARC archives, make them seekable, and read them in parallel."""
