"""DataFrame-to-DataFrame transformations. Any writes are limited to scratch storage."""
