"""Table schemas, readers and the CSV-extract loaders."""
