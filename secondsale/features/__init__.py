"""DataFrame transformations that compute the 31 features of a user-seller pair."""
