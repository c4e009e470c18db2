"""Readers and writers: raw inputs, the bronze/silver/gold lake and a JDBC holiday source."""
