"""Readers: snapshot tables with a date column and the partitioned lake layers."""
