"""Input and output: raw feeds, stored tables, SQL databases and the web."""
