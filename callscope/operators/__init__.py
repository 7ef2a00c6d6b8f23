"""DataFrame transformations. They do not reference storage paths and keep addresses as binary."""
