"""Data layer for the order and web traffic dashboard: filters, panels, rollups and distinct-count sketches."""
