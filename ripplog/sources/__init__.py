"""Readers and writers: the record log and its companion tables, text files, topic folders."""
