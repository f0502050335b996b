"""Readers and writers: catalog tables, delimited text, JDBC and topics."""
