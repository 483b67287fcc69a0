"""The warehouse layers as DataFrame transformations: cleaned, analytics, dimensions and fact."""
