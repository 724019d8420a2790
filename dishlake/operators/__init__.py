"""DataFrame transformations that make up a load. None of them writes to the warehouse."""
