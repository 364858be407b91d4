"""Reusable DataFrame operators; none of them touches the catalog or storage layout."""
