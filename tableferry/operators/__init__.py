"""DataFrame-to-DataFrame transformations. None of them accesses a target directly."""
