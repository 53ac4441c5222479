"""DataFrame transformations from trips to cubes, series, features and scores."""
