"""Output sinks for verdicts, rejected lines and exported records."""
