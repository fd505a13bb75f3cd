"""Read and write web archives (WARC, ISO 28500), and extract text and metadata from them."""
