"""DataFrame transformations for the main pipeline stages, and their shared helpers."""
