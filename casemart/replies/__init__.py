"""Batch generation of draft replies to complaints, using a caller-supplied text model."""
