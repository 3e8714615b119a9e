"""Readers and writers for input tables, persisted tables, CSV, shapefiles and TopoJSON."""
