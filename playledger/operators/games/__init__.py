"""Game recommenders and the catalog, library and friendship operators they depend on."""
