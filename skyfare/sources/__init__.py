"""Readers and writers: survey tables, zip downloads, CSV members and stages."""
