"""DataFrame -> DataFrame operators for cleaning, locating, density and reports."""
