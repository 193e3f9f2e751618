"""Writers of the lake layers, replacing only the dates they write."""
