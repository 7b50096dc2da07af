"""DataFrame transformations from raw data to the star schema, and supporting join utilities."""
