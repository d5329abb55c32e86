"""Warehouse steps composed from the operators: ingest, star schema, marts, reports
and checks."""
