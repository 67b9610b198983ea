"""DataFrame-to-DataFrame transformations. Each handles any number of nights at once."""
