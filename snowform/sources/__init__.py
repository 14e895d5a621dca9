"""Readers: landed archive, raw response feed, CSV exports, paged HTTP source."""
