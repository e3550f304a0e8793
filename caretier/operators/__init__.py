"""DataFrame-to-DataFrame transformations with no path handling or output writes."""
