"""Table schemas, readers, writers and the parser for landed responses."""
