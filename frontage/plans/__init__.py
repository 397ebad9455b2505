"""Resumable pipelines of dependent stages."""
