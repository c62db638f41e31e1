"""Readers for stored tables, payload decoding and connector option builders."""
