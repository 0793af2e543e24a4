"""Lake tables populated from change events."""
