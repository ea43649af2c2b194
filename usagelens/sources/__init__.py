"""Readers and writers: the raw log table, log documents, archives and external stores."""
