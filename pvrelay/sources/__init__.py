"""Readers for the changelog tables and streams, the Avro wire codec and the command sink."""
