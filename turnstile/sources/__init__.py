"""Table schemas, reading and writing tables, and where jobs keep their files."""
