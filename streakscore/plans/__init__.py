"""Reports as functions of (session, data folder), one per analysis."""
