"""Readers for staged tables, raw landing lines and delimited file folders."""
