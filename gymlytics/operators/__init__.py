"""The analytics jobs, one module per subject."""
