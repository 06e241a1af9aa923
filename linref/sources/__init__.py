"""Readers and writers of the tables and feeds the library works on."""
