"""Reports and jobs composed from DataFrame operations over the exchange tables."""
