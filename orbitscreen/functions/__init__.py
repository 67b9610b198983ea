"""Column expressions for geometry, binning, text, time and TLE parsing."""
