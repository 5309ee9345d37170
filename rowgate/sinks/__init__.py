"""Writers: files in a named format and save mode, and message topics."""
