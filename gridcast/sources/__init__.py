"""Readers and writers: Parquet tables, observation CSV, PWW files and NetCDF grids."""
