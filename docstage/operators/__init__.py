"""DataFrame -> DataFrame jobs over documents and staging rows."""
