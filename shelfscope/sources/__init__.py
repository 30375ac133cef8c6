"""Table schemas, loaders, file readers and result sinks."""
