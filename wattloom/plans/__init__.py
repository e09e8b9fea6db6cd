"""Work plans as tables: which hours to request, which to rebuild and which days to publish."""
