"""DataFrame transformations: build pipeline stages and helpers shared across reports."""
