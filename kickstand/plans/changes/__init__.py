"""Jobs that modify stored tables. Each publishes a new version and leaves the old one intact."""
