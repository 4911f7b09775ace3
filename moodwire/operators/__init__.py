"""DataFrame transformations and model training, independent of how or where the data is stored."""
