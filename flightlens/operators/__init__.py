"""DataFrame-to-DataFrame transformations. ``flights`` always has the 20 fact table columns."""
