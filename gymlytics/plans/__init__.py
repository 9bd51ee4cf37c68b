"""Report pages: several jobs refreshed and written together."""
