"""Reading and writing: feed tables, API documents, landing files, CSV, JDBC."""
