"""Raw inputs: declared schemas, readers and typed loads."""
