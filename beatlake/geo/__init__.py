"""Geospatial analysis: grids, police boundaries, clustering and spatiotemporal neighbour search."""
