"""Table readers, delimited text and raw export-line parsing."""
