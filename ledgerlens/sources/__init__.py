"""Readers and writers for the invoice tables and the published outputs."""
