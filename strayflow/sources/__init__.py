"""Sources for records, vectors and models: tables, brokers, watched folders and text files."""
