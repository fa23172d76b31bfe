"""Jobs over table folders, the catalog of packaged queries, and SQL access."""
