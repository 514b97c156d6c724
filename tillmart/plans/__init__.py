"""The warehouse model as DataFrame transformations: staging, identity, dimensions and facts."""
