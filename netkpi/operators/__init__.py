"""Reusable ``DataFrame -> DataFrame`` operators (compose with ``DataFrame.transform``)."""
