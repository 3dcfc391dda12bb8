"""DataFrame transformations for the daily pipeline, and the generic operators they build on."""
