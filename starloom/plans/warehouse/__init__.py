"""The star schema: two dimensions and four facts, their full build and their incremental loads."""
