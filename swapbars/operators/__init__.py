"""DataFrame transformations that turn catalogs and raw logs into bars."""
