"""Batch inference with user-supplied text models and encoders, plus offline stubs for both."""
