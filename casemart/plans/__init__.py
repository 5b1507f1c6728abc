"""The daily pipeline: fact and dimension transformations, and the jobs that load them."""
