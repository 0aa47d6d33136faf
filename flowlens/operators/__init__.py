"""DataFrame transformations. Row-wise operators support both batch and streaming DataFrames."""
