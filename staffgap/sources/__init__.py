"""Readers for the HR exports: Spark tables, folder listings and workbooks."""
