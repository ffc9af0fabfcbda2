"""Reading and writing lake tables, documents, uploaded files and source extracts."""
