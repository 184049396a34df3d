"""Readers and writers: raw trip files, published stage tables, text stage files and model tables."""
