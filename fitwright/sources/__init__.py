"""Readers and writers for tables, delimited text, directory trees, lexicon files, databases and keyed stores."""
