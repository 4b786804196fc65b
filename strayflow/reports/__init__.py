"""Reports on scored traffic, implemented as DataFrame transformations."""
